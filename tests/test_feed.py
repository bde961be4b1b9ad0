"""Uploaded CSV feed parsing, checked against a plain character-by-character
parser of the same rules, plus resume behaviour of the loader."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ledgerflow.plans import feed as feed_plans
from ledgerflow.sources import feed

HEADER = ["order_id", "category", "product", "price", "quantity", "region", "order_date", "channel"]


def split_line(text: str, sep: str):
    """Return (fields, ok) scanning one character at a time."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return fields, False
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(text[j])
                j += 1
            fields.append("".join(buf))
            i = j + 1
            if i == n:
                return fields, True
            if text[i] != sep:
                return fields, False
            i += 1
        else:
            j = text.find(sep, i)
            if j < 0:
                fields.append(text[i:])
                return fields, True
            fields.append(text[i:j])
            i = j + 1


def int32(v):
    if v is None:
        return True
    body = v[1:] if v.startswith("-") else v
    return body.isdigit() and body.isascii() and -2**31 <= int(v) <= 2**31 - 1


def plain_parse(rows):
    by_file = {}
    for f, no, line in rows:
        by_file.setdefault(f, []).append((no, line))
    good, bad, summary = [], [], {}
    for f, lines in by_file.items():
        first = dict(lines).get(1)
        first_text = first[:-1] if first is not None and first.endswith("\r") else first
        first_text = first_text.removeprefix("﻿") if first_text is not None else None
        has_header = first_text in (",".join(HEADER), ";".join(HEADER))
        sep = ";" if first_text == ";".join(HEADER) else ","
        s = {"total": 0, "skipped": 0, "parsed": 0, "rejected": 0}
        for no, line in lines:
            s["total"] += 1
            text = line[:-1] if line.endswith("\r") else line
            if no == 1 and has_header:
                continue
            if text == "" or text.startswith("#"):
                s["skipped"] += 1
                continue
            fields, ok = split_line(text, sep)
            vals = [x if x != "" else None for x in fields]
            if not ok:
                reason = "bad_quote"
            elif len(fields) != 8:
                reason = "field_count"
            elif vals[0] is None:
                reason = "missing_order_id"
            elif not (vals[0].isascii() and vals[0].isdigit() and len(vals[0]) <= 18
                      and int32(vals[3]) and int32(vals[4])):
                reason = "bad_number"
            else:
                reason = None
            if reason:
                s["rejected"] += 1
                bad.append((f, no, line, reason))
            else:
                s["parsed"] += 1
                good.append((f, no, int(vals[0]), vals[1], vals[2],
                             None if vals[3] is None else int(vals[3]),
                             None if vals[4] is None else int(vals[4]), vals[5], vals[6], vals[7]))
        summary[f] = (f, s["total"], has_header, s["skipped"], s["parsed"], s["rejected"])
    return good, bad, list(summary.values())


def load_rows(data_dir):
    t = pq.read_table(os.path.join(data_dir, "order_feed_text.parquet")).to_pylist()
    return [(r["file_name"], r["line_no"], r["line"]) for r in t]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_parser_matches_plain_parser(spark, request, which):
    data_dir = request.getfixturevalue(which)
    good, bad, summary = plain_parse(load_rows(data_dir))
    got_good = [tuple(r) for r in feed_plans.ingest_order_feed(spark, data_dir).collect()]
    assert Counter(got_good) == Counter(good)
    got_bad = [tuple(r) for r in feed_plans.order_feed_rejects(spark, data_dir).collect()]
    assert Counter(got_bad) == Counter(bad)
    got_summary = [tuple(r) for r in feed_plans.feed_file_summary(spark, data_dir).collect()]
    assert Counter(got_summary) == Counter(summary)
    for f, total, has_header, skipped, parsed, rejected in got_summary:
        assert total == int(has_header) + skipped + parsed + rejected


def test_tricky_lines(spark):
    # Made-up upload lines covering quoting, separators and number rules.
    lines = [
        ("a.csv", 1, "﻿order_id,category,product,price,quantity,region,order_date,channel\r"),
        ("a.csv", 2, '1,Home,"Lamp, ""big""",10,2,North,2024-01-01,Store\r'),
        ("a.csv", 3, '2,Home,"open quote,10,2,North,2024-01-01,Store'),
        ("a.csv", 4, "3,Home,Lamp,12,000,2,North,2024-01-01,Store"),
        ("a.csv", 5, ",Home,Lamp,1,2,North,2024-01-01,Store"),
        ("a.csv", 6, "4,Home,Lamp,₹799,2,North,2024-01-01,Store"),
        ("a.csv", 7, "# comment"),
        ("a.csv", 8, "\r"),
        ("a.csv", 9, "5,Home,Lamp,,-3,North,,Store"),
        ("a.csv", 10, "6,Home,Lamp,2147483648,1,North,2024-01-01,Store"),
        ("b.csv", 1, "order_id;category;product;price;quantity;region;order_date;channel"),
        ("b.csv", 2, '7;Toys;"a;b";5;1; West ;2024-02-30;Online'),
        ("c.csv", 1, "8,Toys,Ball,5,1,East,2024-02-01,Online"),
        ("c.csv", 2, '9,Toys,"x"y,5,1,East,2024-02-01,Online'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    classified = feed.classify_lines(df)
    good, bad, summary = plain_parse(lines)
    assert Counter(tuple(r) for r in feed.good_rows(classified).collect()) == Counter(good)
    assert Counter(tuple(r) for r in feed.rejected_lines(classified).collect()) == Counter(bad)
    assert Counter(tuple(r) for r in feed.file_summary(classified).collect()) == Counter(summary)
    reasons = {r.line_no: r.reason for r in feed.rejected_lines(classified).collect() if r.file_name == "a.csv"}
    assert reasons == {3: "bad_quote", 4: "field_count", 5: "missing_order_id", 6: "bad_number", 10: "bad_number"}


def test_loader_resumes_without_repeats(spark, sf_small):
    lines = feed_plans._lines(spark, sf_small)
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    target = tempfile.mkdtemp(prefix="feed-")
    loader = feed_plans.FeedLoader(spark, target)
    first = lines.filter(lines.file_name.isin(files[: len(files) // 2 or 1]))
    loader.load(first)
    loader.load(lines)
    loader.load(lines)
    resumed = Counter(tuple(r) for r in loader.sales().collect())
    once = Counter(tuple(r) for r in feed_plans.ingest_order_feed(spark, sf_small).collect())
    assert resumed == once
    rejects = Counter(tuple(r) for r in loader.rejects().collect())
    assert rejects == Counter(tuple(r) for r in feed_plans.order_feed_rejects(spark, sf_small).collect())
