"""The physical plans have the shape the jobs are designed for."""

from boxlens.plans import clustering, common, reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_parse_types_each_line_once(spark, small_dir):
    text = optimized(common.log_telemetry(spark, small_dir))
    assert text.count("Generate") == 1
    filter_part = text.split("Filter", 1)[1].split("\n", 1)[0]
    # The filter reads the typed values; it never splits the line again.
    assert "split(" not in filter_part
    assert filter_part.index("_shape_ok") < filter_part.index("RLIKE")


def test_no_python_udfs(spark, small_dir):
    for df in (
        common.log_telemetry(spark, small_dir),
        reports.profile_valid(spark, small_dir),
        clustering.device_weights(spark, small_dir),
        reports.reboot_counts(spark, small_dir),
    ):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    text = plan(reports.channel_error_totals(spark, small_dir))
    assert "PushedFilters: [IsNotNull(stream_type), EqualTo(stream_type,M)" in text or "EqualTo(stream_type,M)" in text
    read_schema = text.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "player_url" not in read_schema and "mac" not in read_schema


def test_profile_is_one_scan(spark, small_dir):
    assert plan(reports.profile_valid(spark, small_dir)).count("FileScan") == 1


def test_cluster_join_is_broadcast(spark, small_dir):
    df = clustering.joint_weights(spark, small_dir)
    df.count()
    text = plan(df)
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "SortMergeJoin" not in text


def test_scans_do_not_grow_with_clusters(spark, small_dir):
    from boxlens.operators import clustering as ops

    df = common.reports(spark, small_dir)
    for k in (2, 4, 8):
        assert plan(ops.device_weights(df, k)).count("FileScan") == 1
        assert plan(ops.value_weights(ops.vocabulary(ops.attribute_counts(df)), k)).count("FileScan") == 1


def test_frequencies_are_one_scan(spark, small_dir):
    assert plan(reports.category_frequencies(spark, small_dir)).count("FileScan") == 1
