"""Independent DuckDB SQL implementations of the corpus jobs, each loaded from `<job name>.sql` in this directory."""

from pathlib import Path


def _read(name: str) -> str:
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


QUALITY_VERDICTS_SQL = _read("quality_verdicts")
TEXTS_WITHOUT_BOILERPLATE_SQL = _read("texts_without_boilerplate")
WARC_ROUND_TRIP_SQL = _read("warc_round_trip")
