import datetime as dt
import random

from boxlens.operators.accounts import accounts_at_report_time

START = dt.datetime(2026, 3, 2)


def test_accounts_match_a_plain_loop(spark):
    # Made-up boxes and accounts; times repeat, so that ties come up.
    draw = random.Random(2)
    when = [None] + [START + dt.timedelta(minutes=17 * draw.randint(0, 200)) for _ in range(60)]
    history = [
        (draw.choice(["aa:1", "AA:1", "b", "c"]), draw.choice(when), draw.choice(["007", "7", "-1", "N/A", None]), draw.choice(when[1:5]))
        for _ in range(150)
    ]
    lines = [(draw.choice(["Aa:1", "b", "new"]), draw.choice(when[1:]), n) for n in range(200)]
    reports = spark.createDataFrame(
        history + history[:20], "mac string, event_ts timestamp, service_account_number string, landed_at timestamp"
    )
    got = accounts_at_report_time(spark.createDataFrame(lines, "mac string, event_ts timestamp, account_no long"), reports).collect()
    assert len(got) == len(lines)
    for row in got:
        known = [
            (at, landed, account)
            for mac, at, account, landed in history
            if mac.lower() == row.mac.lower() and at and at <= row.event_ts and account not in (None, "-1", "N/A")
        ]
        latest = max((at for at, *_ in known), default=None)
        landed = max((landed for at, landed, _ in known if at == latest), default=None)
        account = min((account for at, when, account in known if (at, when) == (latest, landed)), default=None)
        assert (row.account, row.account_ts) == (account, latest)
