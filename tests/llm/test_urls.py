"""URL parts, rules and the language models' verdicts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sensorframe.llm import urls
from sensorframe.llm.urls import CLOSE, OPEN, ORDER, STRENGTH, judge_urls


def test_parts_and_rules(spark):
    cases = {"HTTP://Www.Example.NET/en/X?q": ("www.example.net", "/en/X", "example.net/en/", "allow"),
             "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
             "http://a.example.com/de/1#t": ("a.example.com", "/de/1", "example.com/de/", "block"),
             "http://myexample.com/de/": ("myexample.com", "/de/", None, None),
             "x://b.org/fr/://c": ("b.org", "/fr/://c", "org/fr/", "allow"),
             "http://a.net": ("a.net", "", None, None), "nothing": ("", "", None, None), None: ("", "", None, None),
             "http://h?x://y": ("h", "", None, None)}
    rows = spark.createDataFrame([(u, 1) for u in cases], "url string, host int")
    got = {r["url"]: r for r in judge_urls(rows).collect()}
    assert len(got) == len(cases)
    for url, (host, path, rule, verdict) in cases.items():
        assert (got[url]["host"], got[url]["path"], got[url]["rule"]) == (host, path, rule)
        assert got[url]["verdict"] == verdict or verdict is None and got[url]["verdict"] in ("allow", "block")


def test_models_judge_unruled_urls(spark):
    rng = random.Random(6)
    def url(host, words):
        return f"http://{host}/" + "-".join(rng.choice(words) for _ in range(6)) + f"/{rng.randrange(999)}"
    good, bad = ["garden", "science", "history", "museum"], ["casino", "jackpot", "xxl", "winner"]
    rows = [(0, url("good.test", good)) for _ in range(300)] + [(0, url("bad.test", bad)) for _ in range(300)]
    rows += [(1, url("new.test", good)) for _ in range(50)] + [(2, url("new.test", bad)) for _ in range(50)]
    rules = [("allow", "good.test", "/"), ("block", "bad.test", "/")]
    got = judge_urls(spark.createDataFrame(rows, "kind int, url string"), rules).where("kind > 0").collect()
    assert sum((r["kind"] == 1) == (r["verdict"] == "allow") for r in got) >= 97
    assert judge_urls(spark.createDataFrame([], "kind int, url string")).count() == 0


@pytest.mark.parametrize("step", [7, 500_000])
def test_ratio_equals_plain_models(monkeypatch, step):
    monkeypatch.setattr(urls, "STEP_CHARS", step)
    rng = random.Random(step)
    def framed(n, letters):
        return [OPEN + "".join(rng.choices(letters, k=rng.randrange(12))) + CLOSE for _ in range(n)]
    cells, tables, plain = 1 << 23, [], []           # so many that no two contexts meet
    for letters in ("abcd/", "acxy-"):
        texts = framed(40, letters)
        tables.append(sum(np.bincount(found, minlength=cells) for found, _ in urls._counted(pa.array(texts), cells)))
        plain.append((Counter(t[i - n:i] for t in texts for i in range(ORDER, len(t)) for n in range(ORDER + 1)),
                      Counter((n, t[i - n:i + 1]) for t in texts for i in range(ORDER, len(t)) for n in range(ORDER + 1))))

    def log_chance(model, text, i):
        chance = 1 / 256
        for n in range(ORDER + 1):
            chance = (model[1][n, text[i - n:i + 1]] + STRENGTH * chance) / (model[0][text[i - n:i]] + STRENGTH)
        return math.log(chance)

    texts = framed(30, "abcxy/")
    expected = [sum(log_chance(plain[1], t, i) - log_chance(plain[0], t, i) for i in range(ORDER, len(t))) / (len(t) - ORDER)
                for t in texts]
    assert np.allclose(urls.log_ratio(np.array(tables), pa.array(texts)), expected)
