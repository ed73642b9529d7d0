"""Plans that run the training jobs on the input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from earshot.jobs.recommend import recommend_from_export
from earshot.operators.joins import with_match_flag
from earshot.operators.list_quality import compute_list_churn
from earshot.operators.prediction import predict
from earshot.operators.ratings import rating_triples
from earshot.operators.recommend import heard_pairs, top_artists
from earshot.scratch import scratch_path
from earshot.sources.models import ModelFolder, read_spark_model
from earshot.sources.tables import Tables

SIDE_ID_COLUMNS = ["side", "id"]
