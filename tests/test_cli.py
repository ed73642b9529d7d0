"""Test the CLI end to end, from raw export to served recommendations. Play data is synthetic."""

import shlex

import pytest
from earshot.cli.arguments import build_parser
from earshot.sources.models import ModelFolder
from tests.support import write_text

FAST_TRAINING_ARGS = "--rank 2 --iterations 2"
PLAYS = [
    f"u{u}\tkey\ta{a}\t{u + a}" for u in range(12) for a in range(1, 9) if (u + a) % 3
]


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command):
        args = build_parser().parse_args(
            shlex.split(command.replace("~", str(tmp_path)))
        )
        return args.run(spark, args)

    return run_command


def test_select_saves_best_candidate_model(spark, run, tmp_path, capsys):
    write_text(tmp_path / "plays.tsv", *PLAYS)
    run("select ~/plays.tsv ~/plays.tsv ~/model --candidates 1:1000 3:0.01")
    assert "chose model 2" in capsys.readouterr().out
    assert ModelFolder(spark, tmp_path / "model").load().rank == 3


def test_trains_implicit_model_and_reports_coverage(spark, run, tmp_path, capsys):
    write_text(tmp_path / "plays.tsv", *PLAYS)
    run(f"train ~/plays.tsv ~/model --implicit {FAST_TRAINING_ARGS}")
    assert ModelFolder(spark, tmp_path / "model").load().rank == 2
    write_text(tmp_path / "later.tsv", PLAYS[0], "stranger\tkey\ta1\t7")
    run("evaluate ~/later.tsv ~/model")
    output = capsys.readouterr().out.replace(" ", "")
    assert "|1|1|1|" in output and "|user|1|1|11|1|7|" in output
