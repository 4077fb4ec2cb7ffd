from tests.compare import assert_rows_equal
from wardline.llm import queries
from wardline.llm.__main__ import JOBS, main


def test_runs_job_by_name_and_saves_output(spark, small_dir, tmp_path):
    assert len(JOBS) == 13
    main(["secret_findings", small_dir, "--save", f"{tmp_path}/findings"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/findings"),
        queries.secret_findings(spark, small_dir),
    )
