"""Command-line interface. Each job prints a summary of its writes as one line of JSON."""

import json
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from wardline.cli.arguments import build_parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wardline").setLevel(logging.INFO)
    try:
        summary = args.run(args)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
            raise
        raise SystemExit(error.getMessage()) from None
    if summary is not None:
        print(json.dumps(summary))
