"""The quote-aware splitter against a plain-Python reading of the same rule."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cardledger.functions.fields import decoded_fields


def python_split(line: str) -> list[str | None]:
    """Commas split unless inside double quotes; each quote toggles 'inside'."""
    fields, current, inside = [], [], False
    for ch in line:
        if ch == '"':
            inside = not inside
            current.append(ch)
        elif ch == "," and not inside:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(f or None)
    return out


def random_lines(n: int, seed: int = 7) -> list[str]:
    rng = random.Random(seed)
    alphabet = ['a', 'b', ' ', ',', '"', '""', 'Ł', '1', '.', '-', ',"', '",']
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 25))) for _ in range(n)]


def test_split_matches_plain_rule(spark):
    lines = random_lines(3000) + ["", ",", '"', '""', '",",', 'a,"b,c",d', '"x""y",z', ',,,']
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: r.f for r in df.select("i", decoded_fields(F.col("line")).alias("f")).collect()}
    mismatches = [(lines[i], got[i], python_split(lines[i])) for i in range(len(lines)) if got[i] != python_split(lines[i])]
    assert mismatches == []


def python_amount(text):
    import re
    from decimal import ROUND_HALF_UP, Decimal

    if text is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return None
    value = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(10) ** 16 else None


def python_date(text):
    import datetime as dt
    import re

    m = re.fullmatch(r"\[?([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})", text)
    if not m:
        return None
    month, day, yy, hour, minute = (int(g) for g in m.groups())
    try:
        return dt.datetime(1900 + yy if yy >= 70 else 2000 + yy, month, day, hour, minute)
    except ValueError:
        return None


def test_amounts_match_decimal_rounding(spark):
    from cardledger.functions.values import parse_amount

    rng = random.Random(11)
    texts = []
    for _ in range(3000):
        sign = rng.choice(["", "-", "+", " "])
        whole = str(rng.randint(0, 10 ** rng.randint(0, 18)))
        frac = "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 6)))
        sep = rng.choice([".", ".", ",", ""])
        texts.append(sign + whole + (sep + frac if frac or sep == "." else ""))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.a for r in df.select("i", parse_amount(F.col("t")).alias("a")).collect()}
    assert [(t, got[i]) for i, t in enumerate(texts) if got[i] != python_amount(t)] == []


def test_dates_match_calendar(spark):
    from cardledger.functions.dates import parse_payment_date

    rng = random.Random(13)
    texts = []
    for _ in range(3000):
        month = str(rng.randint(0, 14)).zfill(rng.choice([1, 2]))
        day = str(rng.randint(0, 32)).zfill(rng.choice([1, 2]))
        yy = str(rng.randint(0, 99)).zfill(rng.choice([1, 2, 2, 3]))
        hour = str(rng.randint(0, 25)).zfill(rng.choice([1, 2]))
        minute = str(rng.randint(0, 61)).zfill(rng.choice([1, 2, 2]))
        texts.append(rng.choice(["", "", "[", "[[", " "]) + f"{month}/{day}/{yy} {hour}:{minute}")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.ts for r in df.select("i", parse_payment_date(F.col("t")).alias("ts")).collect()}
    assert [(t, got[i]) for i, t in enumerate(texts) if got[i] != python_date(t)] == []
