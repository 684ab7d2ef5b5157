"""Run every stage, or one, from the command line and print the executive summary."""

import argparse
import json
from collections.abc import Sequence

from letterlake.plans.full_run import STAGES, run_stages
from letterlake.session import build_session
from letterlake.sources.workspace import WORKSPACE_SETTING, Workspace


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="letterlake", description=__doc__)
    parser.add_argument("sources", help="folder that holds the source tables")
    parser.add_argument("workspace", help="folder for the lake, models and reports")
    parser.add_argument(
        "--stage", choices=STAGES, help="run only this stage, after the data stage"
    )
    parser.add_argument("--quick", action="store_true", help="try fewer model settings")
    args = parser.parse_args(argv)

    spark = build_session(settings={WORKSPACE_SETTING: args.workspace})
    summary = run_stages(Workspace.open(spark, args.sources), args.stage, args.quick)
    print(json.dumps(summary, indent=2, ensure_ascii=False))


if __name__ == "__main__":
    main()
