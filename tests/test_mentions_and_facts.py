"""Opinion mentions against a plain search, biography facts, and alerts of late uploads."""

import datetime
import random
import re

from pyspark.sql import functions as F

from courtlens.functions.pages import extract_bio_facts
from courtlens.operators.linkage import mention_counts
from courtlens.streaming.refresh_stream import run_refresh_stream


def test_mentions_equal_a_plain_search_with_many_common_initials(spark):
    rng = random.Random(7)
    words = ["A", "B", "Smith", "Jones", "Lee", "O'Neil", "Jr.", "the", "court", "a"]
    names = [(i, f"A {last}") for i, last in enumerate(["Smith", "Jones", "Lee", "B Smith", "O'Neil", "Smith Jr."])] + [(6, "Lee"), (7, "B A B")]
    texts = [(i, rng.choice([" ", "  ", "\n"]).join(rng.choices(words, k=rng.randint(0, 40)))) for i in range(150)]
    got = mention_counts(spark.createDataFrame(names, "id long, name string"), spark.createDataFrame(texts, "doc_id long, text string"), ["id"], "name")
    plain = {i: re.compile(r"(?<![a-z0-9_])" + re.escape(n.lower()) + ("" if n.endswith(".") else r"(?![a-z0-9_])")) for i, n in names}
    want = {i: sum(bool(p.search(re.sub(r"\s+", " ", t).lower())) for _, t in texts) for i, p in plain.items()}
    assert {r.id: r.opinion_count for r in got.collect()} == want


def test_biography_facts(spark):
    bios = [  # made-up biographies
        "She graduated from Calbrook College in 1984. He is a graduate of St. Anne's-on-Hill School. More.",
        "Judge X received her J.D. from O'Hara Law-School in 1990. Appointed by then-Governor Ann Lee Moss, in May.",
        "They were elected in March 3, 2015 and appointed on June 12 2019. Joined in March 2015.",
        "No facts here.",
    ]
    rows = extract_bio_facts(spark.createDataFrame([(b,) for b in bios], "bio string")).collect()
    assert rows[0].education == ["graduated from Calbrook College in 1984", "a graduate of St"]
    assert rows[1].education == ["received her J.D. from O'Hara Law-School in 1990"]
    assert rows[1].appointed_by == "then-Governor Ann Lee Moss"
    assert rows[2].date_start == "elected in March 3, 2015" and rows[2].education is None
    assert (rows[3].education, rows[3].appointed_by, rows[3].date_start) == (None, None, None)


def test_alerts_do_not_depend_on_the_order_of_batches(spark, data_dir, scratch):
    like = spark.read.parquet(f"{data_dir}/sf0.001/snapshot_uploads.parquet").filter("status = 'ok' and size(judges) > 0").limit(1)
    days = [datetime.datetime(2024, 1, 1 + d) for d in range(3)]

    def upload(day, cases):
        at = F.lit(days[day]).cast("timestamp")
        return like.withColumns({"upload_id": F.lit(day).cast("long"), "landed_at": at, "snapshot_at": at, "total_cases": F.lit(cases).cast("long")})

    for day, cases in ((0, 100), (2, 50)):
        upload(day, cases).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    run_refresh_stream(spark, f"{scratch}/landing", f"{scratch}/store", f"{scratch}/checkpoint")
    upload(1, 70).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    late = run_refresh_stream(spark, f"{scratch}/landing", f"{scratch}/store", f"{scratch}/checkpoint")
    assert [r.alert_count for r in late.collect()] == [0]  # 100, 70, 50: no fall of more than 40 percent
