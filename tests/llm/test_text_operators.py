"""Text operators against plain versions of their rules, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketlane.llm import mixing, near_dedup, passage_dedup, pieces, quality, secrets
from basketlane.llm import personal_data as personal
from conftest import data_dir

WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "ru", "te") for b in ("na", "so", "vi") for c in ("", "r", "st")]


def prose(seed: int, n: int) -> str:
    """Made-up words in random order."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, texts):
    """Documents with ids from 0, and a column whose name the operators might use themselves."""
    rows = [(i, t, "en", f"host{i % 2}", len(t or ""), i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, id long")


def components(texts):
    """The smallest id reachable over links of Jaccard similarity 0.75 or more, by comparing all pairs."""
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()})
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b) > 0:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return [(len(s), x) for s, x in zip(sets, label, strict=True)]


def edited(text: str, seed: int, n: int) -> str:
    words = text.split()
    rng = random.Random(seed)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    base = prose(1, 120)
    texts = [base, base.upper(), None, "", "  ", "Two words", "two\twords", base + " end"]
    texts += [edited(base, k, k % 7) for k in range(40)] + [prose(k, 60) for k in range(2, 20)]
    want = components(texts)
    docs = documents(spark, texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(texts))] == want
    monkeypatch.setattr(near_dedup, "GROUP_SHINGLES", 1000)  # the family is now cut into blocks
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(texts))] == want
    left = near_dedup.without_near_duplicates(docs.union(docs.limit(3)))
    assert sorted(r.doc_id for r in left.collect()) == [i for i, (_, c) in enumerate(want) if c == i]
    assert left.columns == docs.columns


def test_empty_tables(spark):
    empty = documents(spark, []).where("doc_id < 0")
    assert near_dedup.near_duplicates(empty).count() == 0
    assert quality.judged_documents(empty).count() == 0
    assert mixing.mixed(empty).count() == 0
    assert passage_dedup.repeated_passages(empty).count() == 0
    assert personal.personal_data(empty).count() == 0
    assert secrets.learn_formats(empty) is None


def test_repeated_passages(spark):
    shared = prose(50, 60)
    texts = [f"{prose(51, 80)} {shared} {prose(52, 30)}", f"x {shared}", prose(53, 200), None, "", f"{shared} {prose(54, 9)} y"]
    found = passage_dedup.repeated_passages(documents(spark, texts)).collect()
    assert {r.doc_id for r in found} == {0, 1, 5}
    for r in found:
        assert texts[r.doc_id][r.start : r.stop] in shared + " "
        assert r.kept == (r.doc_id == 0)


def without_cut_passages(spark, texts):
    """The texts after everything that needn't be kept is cut out."""
    left = list(texts)
    found = passage_dedup.repeated_passages(documents(spark, texts)).collect()
    for r in sorted(found, key=lambda r: -r.start):
        if not r.kept:
            left[r.doc_id] = left[r.doc_id][: r.start] + left[r.doc_id][r.stop :]
    return left


def test_a_passage_after_a_known_header_keeps_one_copy(spark):
    header, passage = prose(60, 40), prose(61, 60)
    texts = [f"{header} {prose(62, 30)}", f"{header} {passage} {prose(63, 30)}", f"{prose(64, 30)} {header} {passage}"]
    left = without_cut_passages(spark, texts)
    middle = passage[80:-80]
    assert [middle in t for t in left] == [False, True, False]
    assert [header[80:-80] in t for t in left] == [True, False, False]


def test_copies_within_a_document_are_cut(spark):
    inner, shared = prose(80, 60), prose(81, 60)
    texts = [f"{inner} {prose(82, 30)} {inner} {shared} {prose(83, 30)} {shared}", f"{prose(84, 30)} {shared}"]
    left = without_cut_passages(spark, texts)
    assert [t.count(inner[80:-80]) for t in left] == [1, 0]
    assert [t.count(shared[80:-80]) for t in left] == [1, 0]


def test_repeated_passages_without_spaces(spark):
    rng = random.Random(70)
    signs = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(n))  # made-up text in Chinese characters
    tabbed, chinese = prose(71, 60).replace(" ", "\t"), signs(200)
    texts = [f"{prose(72, 30)} {tabbed}", f"{tabbed} {prose(73, 30)}", signs(90) + chinese, chinese + signs(90)]
    found = passage_dedup.repeated_passages(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.first_doc_id, r.kept) for r in found) == [(0, 0, True), (1, 0, False), (2, 2, True), (3, 2, False)]


@pytest.mark.parametrize("text", ["", None, "a b c a b c a b c", "one\n\none\n two\none", "é ü x # $5", "w " * 70])
def test_quality_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    want = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered))
    assert quality.text_measures(text) == want


def test_soft_failures_count_only_at_doubtful_hosts(spark):
    good, marked = prose(3, 80), " ".join(f"{w}##" for w in prose(4, 80).split())
    rows = [(i, good if i % 2 else marked, "bad") for i in range(40)] + [(100 + i, good, "fair") for i in range(400)]
    docs = spark.createDataFrame([*rows, (999, marked, "fair"), (1000, None, None)], "doc_id long, text string, source string")
    kept = {r.doc_id: r.kept for r in quality.judged_documents(docs).collect()}
    assert kept[999] and not kept[0] and kept[1] and not kept[1000]
    assert {r.doc_id for r in quality.good_documents(docs).collect()} == {i for i, k in kept.items() if k}


def test_host_rates_are_shrunk_towards_the_common_rate(spark):
    bad_of = {"a": (30, 40), "b": (5, 50), "c": (1, 2), "d": (20, 200), None: (0, 3)}
    rows = [(host, i < bad) for host, (bad, n) in bad_of.items() for i in range(n)]
    got = {r.host: (r.rate, r.doubtful) for r in quality.host_verdicts(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    rates = [bad / n for bad, n in bad_of.values()]
    mean = sum(bad for bad, _ in bad_of.values()) / len(rows)
    spread = sum((r - sum(rates) / len(rates)) ** 2 for r in rates) / (len(rates) - 1)
    true_spread = spread - mean * (1 - mean) * sum(1 / n for _, n in bad_of.values()) / len(rates)
    strength = max(mean * (1 - mean) / true_spread - 1, 1)
    for host, (bad, n) in bad_of.items():
        rate = (bad + mean * strength) / (n + strength)
        assert got[host] == (pytest.approx(rate), rate > mean)
    alike = spark.createDataFrame([(f"h{i % 9}", i % 10 == 0) for i in range(900)], "host string, failed boolean")
    assert not any(r.doubtful for r in quality.host_verdicts(alike).collect())


def luhn(value: str) -> bool:
    d = [int(c) for c in re.sub("[^0-9]", "", value)][::-1]
    return 12 <= len(d) <= 19 and (sum(d[::2]) + sum(2 * x - 9 * (x > 4) for x in d[1::2])) % 10 == 0


PLAIN = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", luhn),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(re.sub("[^0-9]", "", v)) <= 15),
)
# Made-up addresses and numbers; the card numbers are the usual test numbers.
PERSONAL = [
    "a@b.c_d@e.f, x.y@z 1.2.3.4.5 999.1.1.1 001.002.3.04",
    "4111 1111 1111 1111 +1 (555) 123-4567 +49.30.1234567-",
    "\U0001f600é a@b.cc 10.0.0.1" + "9" * 50,
    "x" * 50_000 + "@a.b " + "7" * 50_000,
    "a@b.c@d.e@f.g 4111-1111-1111-1112",
    None,
    "",
]


def test_personal_data_equals_plain_rules(spark):
    rows = {r.doc_id: r for r in personal.personal_data(documents(spark, PERSONAL)).collect()}
    for i, text in enumerate(PERSONAL):
        found = [(m.start(), k, f"{name}:{m.start()}:{m.end()}") for k, (name, p, ok) in enumerate(PLAIN) for m in re.finditer(p, text or "") if ok(m[0])]
        listed = ",".join(s for _, _, s in sorted(found))
        assert rows[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_checksums_context_and_masking(spark):
    # A published example account number, the same with a wrong digit, and an invented national id.
    texts = ["pay GB82 WEST 1234 5698 7654 32 now", "pay GB83 WEST 1234 5698 7654 32 now", "ssn 123-45-6789", "lot 123-45-6789", None]
    docs = documents(spark, texts)
    assert [r.spans for r in personal.personal_data(docs).orderBy("doc_id").collect()] == ["iban:4:31", "", "national_id:4:15", "", ""]
    out = personal.mask_personal_data(docs).orderBy("doc_id")
    assert [r.text for r in out.collect()] == ["pay <iban> now", texts[1], "ssn <national_id>", texts[3], None]
    assert out.columns == docs.columns


def test_account_numbers_next_to_capitals_and_digits(spark):
    # Published example account numbers.
    german, british, belgian = "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "BE68539007547034"
    texts = [
        f"{german} BIC: COBADEFF",
        f"{british} The bank",
        f"{german} {british} {belgian} {german}",
        f"BE12 IBAN {german}, BE12 IBAN DE89 3704 0044 0532 0130 00 2024",
        f"{german}0 {german}X",
    ]
    out = personal.mask_personal_data(documents(spark, texts)).orderBy("doc_id")
    assert [r.text for r in out.collect()] == [
        "<iban> BIC: COBADEFF",
        "<iban> The bank",
        "<iban> <iban> <iban> <iban>",
        "BE12 IBAN <iban>, BE12 IBAN <iban> 2024",
        texts[4],
    ]


def test_mixing_meets_the_weights(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "small").when(F.col("id") % 10 < 9, "large").alias("source"), F.lit(1).alias("times")
    )
    out = mixing.mixed(docs, {"small": 3.0, "large": 1.0}).cache()
    counts = {r.source: r["count"] for r in out.groupBy("source").count().collect()}
    assert None not in counts
    assert abs(counts["small"] - 15_000) < 600 and abs(counts["large"] - 5_000) < 350
    assert out.columns == [*docs.columns, "mix_copy"]
    assert sorted(out.collect()) == sorted(mixing.mixed(docs.repartition(3), {"small": 3.0, "large": 1.0}).collect())
    repeats = Counter(Counter(r.doc_id for r in out.collect() if r.source == "small").values())
    assert abs(repeats[7] / 2000 - 0.1465) < 0.03  # Poisson with mean 7.5


def test_large_rates_are_summed_draws(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"))
    assert abs(mixing.mixed(docs, size=100.0).count() - 30_000) < 900


def test_pieces_equal_the_library_and_decode_exactly(spark):
    from sentencepiece import SentencePieceProcessor

    vocabulary = pieces.Vocabulary.load()
    library = SentencePieceProcessor(model_file=vocabulary.name)
    texts = [r[0] for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("text").limit(60).collect()]
    odd = ["", None, " ", "  lead", "a  b\n\tc ", "x\x00y", "ﬁne é 日本語", " " * 3000 + "x", "a" * 3000, "a▁b ▁"]
    for r in pieces.encoded_documents(documents(spark, odd + texts), vocabulary).collect():
        text = (odd + texts)[r.doc_id]
        assert r.restored
        if text is None or "▁" in text:  # the library turns this character into a space; here it stays
            continue
        assert r.pieces == library.encode(text)


# Made-up credentials; none belongs to any account.
def fake_key(seed: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") for _ in range(16))


def test_secret_patterns():
    text = f'password = "abc" Token: hunter22x AKIA{fake_key(1)} {"0af3" * 7} 0af30af3 api_key:  QWErty12 paſſword=aaaaaaaa'
    found = [(secrets.KINDS[k], text[a:b]) for a, k, b in secrets.secret_spans(text, None)]
    assert found == [("assign", "Token: hunter22x"), ("access", "AKIA" + fake_key(1)), ("hex", "0af3" * 7), ("assign", "api_key:  QWErty12")]
    assert secrets.secret_spans(None, None) == secrets.secret_spans("", None) == []


def test_inferred_formats_find_unnamed_credentials():
    texts = [f"{prose(k, 30)} secret: {fake_key(k)} release-2024.{k}.notes.txt build_{k}_of_the_day" for k in range(100)]
    formats = secrets.SecretFormats.learn(texts)
    unnamed = [f"see {fake_key(1000 + k)} there" for k in range(50)]
    found = sum(bool(secrets.secret_spans(t, formats)) for t in unnamed)
    assert found >= 40
    assert not any(secrets.secret_spans(f"release-2024.{k}.notes.txt {prose(k, 50)}", formats) for k in range(100, 200))


def test_unnamed_credentials_in_the_sample_do_not_hide_others():
    texts = [f"{prose(k, 30)} secret: {fake_key(k)} release-2024.{k}.notes.txt build_{k}_of_the_day" for k in range(100)]
    texts[:10] = [f"{t} see {fake_key(5000 + k)}" for k, t in enumerate(texts[:10])]
    formats = secrets.SecretFormats.learn(texts)
    assert sum(bool(secrets.secret_spans(f"see {fake_key(1000 + k)} there", formats)) for k in range(50)) >= 45
    assert not any(secrets.secret_spans(f"release-2024.{k}.notes.txt build_{k}_of_the_day", formats) for k in range(100, 200))


def test_formats_are_learned_where_prose_names_secrets(spark, monkeypatch):
    monkeypatch.setattr(secrets, "SAMPLE_DOCUMENTS", 30)
    texts = [f"the secret token of {prose(k, 9)}" for k in range(600)] + [f"token = '{fake_key(k)}=='" for k in range(30)]
    formats = secrets.learn_formats(documents(spark, texts))
    assert formats is not None
    assert secrets.secret_spans(f"see {fake_key(1000)}== there", formats)
