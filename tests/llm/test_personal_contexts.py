"""Contexts of personal data against a plain count, and what they find."""

import math
import re

from stockpulse.llm import personal_data


def tokens(text):
    return [t.lower() for t in re.findall(r"[^\W_]+|[^\w\s]|_", text)]


def plain_contexts(texts, places):
    """Confidence of each telling context; ``places`` are (text number, start, end, certain) of all identifiers."""
    seen, runs = {}, {}
    for text in texts:
        words = tokens(text)
        for n in (1, 2, 3):
            for i in range(len(words) - n + 1):
                runs[" ".join(words[i:i + n])] = runs.get(" ".join(words[i:i + n]), 0) + 1
    for i, start, end, certain in places:
        before, after = tokens(texts[i][:start])[-3:], tokens(texts[i][end:])[:3]
        around = {" ".join(before[-n:]) + " _" for n in range(1, len(before) + 1)} | {"_ " + " ".join(after[:n]) for n in range(1, len(after) + 1)}
        for context in around:
            if re.search(r"[^\W\d_]", context):
                seen.setdefault(context, []).append((texts[i][start:end], certain))
    score = {texts[i][start:end]: float(certain) for i, start, end, certain in places}
    certain = {value for value, s in score.items() if s}
    for _ in range(3):
        telling = {}
        for context, values in seen.items():
            n = max(len(values), runs.get(context.removeprefix("_ ").removesuffix(" _"), 0))
            p = sum(score[v] for v, _ in values) / n
            low = (p + 1.92 / n - 1.96 * math.sqrt(p * (1 - p) / n + 0.96 / n**2)) / (1 + 3.84 / n)
            if len({v for v, _ in values if score[v] >= 0.8}) >= 5 and low >= 0.8:
                telling[context] = low
        score = {v: 1.0 if v in certain else max([telling[c] for c, values in seen.items() if c in telling and v in dict(values)], default=0.0) for v in score}
    return telling


def test_contexts_equal_a_plain_count_and_lead_to_others(spark):
    # Made-up addresses and customer numbers: "account" leads to numbers, and these to "client no".
    texts = [f"x{'abcdefg'[i % 7]} account: me{i}@mail.example.com y{'abcde'[i % 5]}" for i in range(600)]
    texts += [f"q{'abcdefg'[i % 7]} account: 77-{1000 + i} z{'abcde'[i % 5]}" for i in range(20)]
    texts += [f"r{'abcdefg'[i % 7]} client no 77-{1000 + i % 20} v{'abcde'[i % 5]}" for i in range(60)] + ["our client no 99-4321 left", "in the year 20261"]
    places = [(i, m.start(), m.end(), "@" in m[0]) for i, t in enumerate(texts) for m in re.finditer(r"me\d+@[a-z.]+|\d\d-\d{4}|\d{5}", t)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.context: r.confidence for r in personal_data.telling_contexts(docs).collect()}
    plain = plain_contexts(texts, places)
    assert set(found) == set(plain) and all(abs(found[c] - plain[c]) < 1e-9 for c in found)
    assert {"account : _", "client no _"} <= set(found)
    clean = {r.doc_id: r.text for r in personal_data.without_personal_data(docs).collect()}
    assert clean[680] == "our client no [CONTEXT] left" and clean[681] == texts[681]


def test_secrets_are_found_and_years_and_prices_stay(spark):
    # Made-up secrets; the last one is too short for a key.
    texts = [f'Some text {"ab" * (i % 4)} token = "{i:04d}a9b8c7d6e5f4a3b2c1d0{i:04d}" and more' for i in range(30)]
    texts += ['token = "12ab34"', "In 2019 it was 1999.50 dollars", "commit 0123456789abcdef0123456789abcdef", None, ""]
    clean = [r.text for r in personal_data.without_personal_data(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()]
    assert clean[1] == 'Some text abab token = "[CONTEXT]" and more'.replace("abab", "ab")
    assert clean[30:] == ['token = "[CONTEXT]"', *texts[31:]]
