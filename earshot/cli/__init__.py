"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import logging
import sys
from collections.abc import Sequence

from earshot.cli.arguments import build_parser
from earshot.session import build_session
