"""Run corpus processing stages as a resumable pipeline."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardline.llm.corpus import read_table
from wardline.llm.shuffles import PARQUET_OPTIONS
from wardline.sources.files import fingerprint
from wardline.sources.results import ResultTable

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    data_dir: str,
    input_tables: Sequence[str],
    stages: Sequence[tuple[str, Stage]],
    output_dir: str,
) -> dict[str, DataFrame]:
    """Run the stages in order on the first of the `input_tables` in `data_dir` and return their outputs by name.

    Each output is written to `<output_dir>/<name>` and read back for the next stage. A stage is skipped if its output
    is complete and matches the upstream table's version or, for the first stage, the fingerprint of all input files.
    """
    upstream_version = fingerprint(
        spark, [f"{data_dir}/{name}.parquet" for name in input_tables]
    )
    df = read_table(spark, data_dir, input_tables[0])
    results = {}
    for name, stage in stages:
        table = ResultTable(spark, f"{output_dir}/{name}").finish_swap()
        if table.note.get("origin") != upstream_version:
            metadata = {"origin": upstream_version, "version": uuid.uuid4().hex}
            table.replace(stage(spark, df, data_dir), metadata, **PARQUET_OPTIONS)
        df = results[name] = table.read()
        upstream_version = table.note["version"]
    return results
