"""Funding per company against a plain count."""

from collections import Counter, defaultdict

from tidemark.functions.expressions import parse_event_time
from tidemark.operators import enrich


def test_rounds_count_each_event_once(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.01/event_records.parquet")
    read = {r.ord: r for r in enrich.recover_amounts(df).collect()}
    rows = df.select("ord", "event_id", "company_id", "company_name", "financing_type", parse_event_time("effective_date").alias("e"),
                     parse_event_time("found_at").alias("f")).orderBy("ord").collect()
    names, first, seen, groups = defaultdict(Counter), {}, set(), defaultdict(list)
    for r in rows:
        if r.company_id is not None and r.company_name is not None:
            names[r.company_id][r.company_name] += 1
            first.setdefault((r.company_id, r.company_name), r.ord)
        if r.company_id is None or r.financing_type is None or r.event_id and r.event_id in seen:
            continue
        seen.add(r.event_id)
        amount, at = read.get(r.ord), r.e or r.f
        known = amount is not None and amount.value is not None and amount.value >= 0
        groups[r.company_id, at and at.year, amount.currency if known else None].append(amount.value if known else None)
    name = lambda c: min(names[c], key=lambda n: (-names[c][n], first[c, n]), default=None)
    want = {(c, name(c), y, m, len(v), m and round(sum(v), 2), m and max(v)) for (c, y, m), v in groups.items()}
    got = [(*r[:5], r.total and round(r.total, 2), r.largest) for r in enrich.funding_report(df).collect()]
    assert len(got) == len(want) and {tuple(x or None for x in g) for g in got} == {tuple(x or None for x in w) for w in want}
