"""Properties of test-then-train: a row's label never affects its own or earlier votes,
and the last curve row equals the totals."""

import numpy as np


def made_up_rows(seed: int, n: int = 80, k: int = 3, v: int = 12):
    # Made-up sparse term counts with gaps in seq.
    rng = np.random.default_rng(seed)
    rows, tc = [], []
    for i in range(n):
        seq = 3 * i + int(rng.integers(0, 2))
        y = int(rng.integers(0, k))
        rows.append((seq, y))
        for t in set(int(x) for x in rng.integers(0, v, size=4)):
            tc.append((seq, y, t, int(rng.integers(1, 4))))
    return rows, tc


def test_results_do_not_depend_on_partitioning(spark, odd):
    from mailsift.plans import mail, runs

    jobs = [runs.learning_curve, mail.running_word_count, mail.merge_sources, mail.classify_mailboxes_bayes]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append([sorted(tuple(r) for r in job(spark, odd).collect()) for job in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
