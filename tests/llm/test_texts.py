"""Operators on texts: round trips, planted cases and accuracy on held-out rows. All texts are made up."""

import base64
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import bpe, quality, secret_scan, syncmers, toxicity
from marketlake.llm.deobfuscation import Restorer, trigram_counts

NICE = "the quick brown fox jumps over lazy dogs while children read stories about rivers and mountains".split()
NASTY = ["grumblehead", "snotling", "muckbrain"]


def _texts(rng, many, nasty):
    out = []
    for _ in range(many):
        words = rng.choices(NICE, k=rng.randint(5, 80))
        if nasty:
            words[rng.randrange(len(words))] = rng.choice(NASTY)
            words.append(rng.choice(NASTY))
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize("disguised", ["sn0tl1ng", "s n o t l i n g", "s.n.o.t.l.i.n.g", "snooootling", "$notling", "SNOTLING"])
def test_disguised_words_are_restored(disguised):
    restorer = Restorer(trigram_counts(_texts(random.Random(1), 300, True)))
    assert restorer.restore(f"you {disguised} there") == "you snotling there"


@pytest.mark.parametrize("disguised", ["s n o t l i n g.", '"s n o t l i n g', "s  n o\tt l  i n g", "(s n 0 t l ! n g),", "snottling"])
def test_disguises_beside_punctuation_and_wide_spaces(disguised):
    restorer = Restorer(trigram_counts(_texts(random.Random(1), 300, True)))
    assert restorer.restore(f"you {disguised} there") == "you snotling there"


def test_words_of_signs_only_and_numbers():
    texts = [f"{t} toast" for t in _texts(random.Random(1), 300, False)]
    restorer = Restorer(trigram_counts(texts))
    assert restorer.restore("you +04$+ and 70457") == "you toast and toast"
    restorer = Restorer(trigram_counts([f"{t} 12.50 in 2024, 1000000" for t in texts]))
    assert restorer.restore("in 2024 for 12.50") == "in 2024 for 12.50"


def test_plain_text_is_left_alone():
    # A corpus in which single letters are words.
    texts = [f"{t} a i o {t}" for t in _texts(random.Random(1), 100, False)]
    restorer = Restorer(trigram_counts(texts))
    assert restorer.restore("The dogs read a I o stories") == "the dogs read a i o stories"


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(4)
    rows = [(i, t, 0) for i, t in enumerate(_texts(rng, 300, False))]
    rows += [(1000 + i, t, 1) for i, t in enumerate(_texts(rng, 100, True))]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = table.where("doc_id % 4 != 0").select("doc_id", "toxic")
    model = toxicity.fit(table.select("doc_id", "text"), labels)
    extra = spark.createDataFrame([(1, "you s n o t l i n g"), (2, None), (3, ""), (4, "!!! 123")], "doc_id long, text string")
    held = toxicity.score(table.where("doc_id % 4 = 0"), model).select("toxic", "toxicity.score").collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in held]) > 0.97
    scores = {r.doc_id: r.toxicity for r in toxicity.score(extra, model).collect()}
    assert scores[1].score > 0.5 and scores[1].found == ["snotling"]
    assert all(0 <= scores[i].score < 0.5 for i in (2, 3, 4))


def test_toxicity_without_examples(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = toxicity.fit(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(empty, model).count() == 0


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_equal_the_tokenizers_library(spark, tokenizer_file):
    from tokenizers import Tokenizer

    rng = random.Random(6)
    signs = [*map(chr, range(1, 0x300)), *"  \t\nabcdefghij'st", "<|endoftext|>", "😀", "漢", "　", "½"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(800)]
    texts += ["x" * 3000, " ".join(NICE) * 300, "supercalifragilistic" * 20, "", None]
    table = spark.createDataFrame([*enumerate(texts)], "id int, text string")
    spec = bpe.read_tokenizer(spark, tokenizer_file)
    made = table.select("id", bpe.round_trip(F.col("text"), spec).alias("r"), bpe.encode(F.col("text"), spec).alias("ids"))
    found = {r.id: r for r in made.withColumn("again", bpe.decode(F.col("ids"), spec)).collect()}
    other = Tokenizer.from_file(tokenizer_file)
    for i, text in enumerate(texts):
        assert found[i].ids == found[i].r.ids == other.encode(text or "", add_special_tokens=False).ids
        assert found[i].again == found[i].r.decoded == (text or "")


def test_known_secrets_equal_a_plain_search():
    rng = random.Random(7)
    parts = ["password", "Token", " = ", ":", '"', "api_key", "apikey", "AKIA", "ABCDEFGH12345678", "deadbeef" * 3, "ab1", " ", "=", "é", "secret"]
    patterns = {
        "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 0, 20),
        "hex": ("[0-9a-f]+", 0, 0, 24),
    }
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        expected = [
            (kind, m.start(), m.end())
            for kind, (pattern, flags, group, least) in patterns.items()
            for m in re.finditer(pattern, text, flags)
            if len(m[group]) >= least
        ]
        assert [s[:3] for s in secret_scan.scan(text) if s[0] != "random"] == sorted(expected, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))


def test_random_strings_are_found_and_masked(spark):
    rng = random.Random(8)
    keys = [base64.b64encode(rng.randbytes(30)).decode() for _ in range(100)]
    names = ["getElementByIdentifier2", "usr/local/lib/python3/site-packages", "SomeClassNameFactory2Builder", "4111111111111111"]
    rows = [*enumerate([f"é my {k} here" for k in keys] + [f"call {n} now" for n in names * 10] + [None, ""])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.spans for r in secret_scan.find(table).collect()}
    assert sum(len(found[i]) == 1 and found[i][0].start == 5 for i in range(100)) >= 98
    assert not any(found[i] for i in range(100, len(rows)))
    masked = {r.doc_id: r.text for r in secret_scan.mask(table).collect()}
    assert masked[0] == "é my [secret] here" and masked[100] == rows[100][1] and masked[len(rows) - 2] is None


def test_random_strings_after_names_and_in_paths(spark):
    # The keys are made up for the test.
    rng = random.Random(13)
    forms = ["DB_KEY={}", "sig={}", "api/v1/some-user/{}", "files/projects/shared/documents/readers/{}", "live_key-{}"]
    rows = []
    for form in forms:
        for _ in range(40):
            key = "".join(rng.choices(secret_scan.ENCODINGS["base62"], k=40))
            rows.append((len(rows), f"see {form.format(key)} here", key))
    padded = base64.b64encode(rng.randbytes(31)).decode()
    rows.append((len(rows), f"see auth={padded} here", padded))
    plain = ["lang=getElementByIdentifier2", "usr/local/lib/python3/site-packages", "name=some-long-title_of/a/page2"]
    table = spark.createDataFrame(rows + [(1000 + i, f"see {plain[i % 3]} here", "") for i in range(60)], "doc_id long, text string, key string")
    masked = {r.doc_id: r.text for r in secret_scan.mask(table).collect()}
    assert np.mean([key not in masked[i] for i, _, key in rows]) >= 0.97
    assert masked[0] == "see DB_KEY=[secret] here" and masked[len(rows) - 1] == "see auth=[secret] here"
    assert all(masked[1000 + i] == f"see {plain[i % 3]} here" for i in range(60))


def test_syncmers_do_not_depend_on_context():
    rng = random.Random(9)
    passage = "".join(rng.choices("abcdefgh é", k=400))
    plain = dict(zip(*map(list, syncmers.anchors(passage))))
    moved = dict(zip(*map(list, syncmers.anchors("Other words. " * 5 + passage))))
    assert len(plain) > 20 and all(moved[p + 65] == h for p, h in plain.items())


def test_anchors_have_their_least_piece_at_an_edge():
    text = "".join(random.Random(10).choices("abcdefgh é", k=300))
    codes = syncmers._scramble(np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64))
    inner = syncmers._piece_hashes(codes, syncmers.INNER).tolist()
    many = syncmers.K - syncmers.INNER + 1
    expected = [i for i in range(len(text) - syncmers.K + 1) if min(inner[i : i + many]) in (inner[i], inner[i + many - 1])]
    assert syncmers.anchors(text)[0].tolist() == expected


def test_a_short_passage_is_found_in_long_texts(spark):
    rng = random.Random(14)
    left, right = ("".join(rng.choices("abcdefghijklmnop ", k=100_000)) for _ in range(2))
    passage = "#" + "".join(rng.choices("abcdefgh é", k=300)) + "#"
    a, b = left[:70_000] + passage + left[70_000:], right[:20_000] + passage + right[20_000:]
    table = spark.createDataFrame([(a, b, a), ("ab", "ab", None)], "a string, b string, c string")
    found = [[[tuple(s) for s in r] for r in row[0]] for row in table.select(syncmers.shared(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert len(found[0][0]) == 1 and found[0][1] == [(0, len(a), 0)] and found[1] == [[(0, 2, 0)], []]
    start, end, other = found[0][0][0]
    assert start <= 70_000 and end >= 70_302 and a[start:end] == b[other : other + end - start]


def test_likeness(spark):
    rng = random.Random(11)
    text, other = ("".join(rng.choices("abcdefgh ", k=2000)) for _ in range(2))
    pairs = [(text, text), (text, text[:1000] + other[:1000]), (text, other), ("", None), ("ab", "ab"), ("ab", "ac")]
    table = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    prints = table.select("i", syncmers.fingerprints(F.col("a")).alias("a"), syncmers.fingerprints(F.col("b")).alias("b"))
    near = [r[0] for r in prints.orderBy("i").select(syncmers.likeness(F.col("a"), F.col("b"))).collect()]
    assert near[0] == 1 and 0.2 < near[1] < 0.5 and near[2] < 0.05
    assert near[3:] == [1, 1, 0]


def test_quality_on_held_out_rows(spark):
    rng = random.Random(12)
    rows = [(i, t, "news", "en", 1) for i, t in enumerate(_texts(rng, 300, False))]
    rows += [(1000 + i, t.upper().replace(" ", "!! "), "ads", None, 0) for i, t in enumerate(_texts(rng, 100, False))]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality int")
    model = quality.fit(table, table.where("doc_id % 3 != 0").select("doc_id", "quality"))
    held = quality.score(table.where("doc_id % 3 = 0").withColumnRenamed("quality", "label"), model).collect()
    assert np.mean([(r.quality >= 0.5) == r.label for r in held]) > 0.97
    odd = spark.createDataFrame([(1, None, None, None)], "doc_id long, text string, source string, lang string")
    assert 0 <= quality.score(odd, model).first().quality <= 1


def test_quality_without_labels_or_with_one_class(spark):
    rows = [(i, t, "news", "en", 1) for i, t in enumerate(_texts(random.Random(2), 20, False))] + [(None, None, None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality int")
    blank = quality.fit(table, table.where("quality = 0").select("doc_id", "quality"))
    assert {r.score for r in quality.score(table, blank, "score").collect()} == {0.5}
    good = quality.fit(table, table.where("doc_id < 10").select("doc_id", "quality"))
    assert all(r.score > 0.99 for r in quality.score(table, good, "score").collect())
    assert quality.score(table.limit(0), quality.fit(table.limit(0), table.select("doc_id", "quality")), "score").count() == 0


def test_surest_levels_stay_near_the_share():
    assert quality._least_sure({90: 5, 80: 10, 70: 100}, 20) == 80
    assert quality._least_sure({90: 50, 80: 10}, 20) == 90
