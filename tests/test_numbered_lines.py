import os
import random
import tempfile

from boxlens.sources.tables import number_log_lines


def _load(spark, texts):
    folder = tempfile.mkdtemp(prefix="boxlens-text-")
    for name, text in texts.items():
        os.makedirs(os.path.dirname(f"{folder}/logs/{name}"), exist_ok=True)
        with open(f"{folder}/logs/{name}", "wb") as out:
            out.write(text.encode())
    rows = number_log_lines(spark, f"{folder}/logs", f"{folder}/lines").collect()
    found = {}
    for row in sorted(rows, key=lambda r: (r.source_file, r.line_no)):
        found.setdefault(row.source_file, []).append((row.line_no, row.line))
    return found


def _lines(text):
    """Lines by the rule: a newline, or a carriage return before it, ends one."""
    *ended, rest = text.split("\n")
    lines = [line.removesuffix("\r") for line in ended] + ([rest] if rest else [])
    return list(enumerate(lines, start=1))


def test_lines_are_numbered_however_files_are_divided(spark):
    draw = random.Random(6)
    long = "".join("".join(draw.choices("abé \r", k=draw.randint(0, 40))) + draw.choice(["\n", "\r\n"]) for _ in range(3000))
    texts = {
        "a/long.log": long,
        "a/b c/short+é%20.log": "one\n\n\r\ntwo\r\r\nth\rree\n",
        "open.log": "one\ntwo\r",
        "open too.log": "one\r\ntwo",
        "blank.log": "\n",
        "none.log": "",
    }
    expected = {name: _lines(text) for name, text in texts.items() if text}
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    try:
        for size in ("128m", "2000b"):
            spark.conf.set(setting, size)
            assert _load(spark, texts) == expected
    finally:
        spark.conf.set(setting, before)
