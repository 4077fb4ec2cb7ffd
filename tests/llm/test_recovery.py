"""Tasks recomputed after executor loss must produce output consistent with tasks that are not rerun."""

from tests.compare import assert_rows_equal
from tests.llm.samples import generate_text
from wardline.llm.simhash import near_duplicate_groups
from wardline.llm.substring_dedup import remove_repeated_substrings


def test_results_are_unchanged_after_partial_shuffle_output_loss(
    spark, corpus, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "3")
    jvm_sc = spark._jsc.sc()
    first_shuffle_id = jvm_sc.newShuffleId()
    documents_df = corpus(
        [
            (i, f"{generate_text(30, i % 7)} {generate_text(30, i % 11)}")
            for i in range(100)
        ]
    )
    result_dfs = [
        remove_repeated_substrings(documents_df, block_bytes=5_000),
        near_duplicate_groups(documents_df),
    ]
    baselines = [result_df.collect() for result_df in result_dfs]

    tracker = jvm_sc.env().mapOutputTracker()
    shuffle_server_id = jvm_sc.env().blockManager().shuffleServerId()
    for shuffle_id in filter(
        tracker.containsShuffle, range(first_shuffle_id, jvm_sc.newShuffleId())
    ):
        tracker.unregisterMapOutput(shuffle_id, 0, shuffle_server_id)
    for result_df, expected in zip(result_dfs, baselines):
        assert_rows_equal(result_df, expected)
