from boxlens.operators.faults import faulty_boxes

SCHEMA = "mac string, stream_type string, channel_id int, vid_frames int, vid_decode_errors int"


def test_a_box_is_compared_with_others_on_its_channels(spark):
    """Channel 1 is bad for everybody; on channel 2 only box x has errors; channel 3 has one viewer."""
    rows = [(mac, "M", 1, 10, 1) for mac in "abx" for _ in range(20)]
    rows += [(mac, "M", 2, 10, int(mac == "x")) for mac in "abx" for _ in range(20)]
    rows += [("c", "M", 3, 10, 5), ("a", "M", 3, 0, 5), ("a", "I", 3, 10, 5), ("a", "M", -1, 10, 5), ("a", "M", 2, 10, None)]
    got = {row.mac: tuple(row)[1:] for row in faulty_boxes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"a": (40, 20, 30.0, False), "b": (40, 20, 30.0, False), "x": (40, 40, 20.0, True)}


def test_no_reports_give_no_boxes(spark):
    assert faulty_boxes(spark.createDataFrame([], SCHEMA)).collect() == []
