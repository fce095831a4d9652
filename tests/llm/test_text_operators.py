"""Text operators against plain versions, on small made-up rows with odd cases."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from bidsight.llm import html, language, mixing, packing, pii, quality, simhash

WORDS = {
    "aa": "the river and those that went with their other things over there".split(),
    "bb": "sich und der nicht eine werden durch zwischen schon immer wieder auch".split(),
}


def sentence(lang: str, seed: int, length: int = 40) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS[lang], length))


def documents(spark, rows):
    """Rows of (doc_id, text) with extra columns whose names operators use themselves."""
    return spark.createDataFrame(
        [(i, t, "x", 0.5, 7) for i, t in rows], "doc_id long, text string, component_id string, score double, length int"
    )


# Made-up texts; no address, number or account belongs to anyone.
PERSONAL = [
    None, "", "none here", "a@b.com..x@y.zz", "x.a@b.co@d.com", "999.1.2.3.4 1.2.3.4.5.6.7.8 300.1.1.1",
    "4111 1111 1111 1111", "1 4111-1111-1111-1111 2", "é😀 a_b@c.d é +1 (650) 555-1234 -", "+1 ++12345678 +123.",
    "ask a@b.cc or 1.2.3.4 now " * 450, "1" * 20000, "a" * 20000, "a@b" + ".c" * 5000, "1 " * 2000, " ".join(["4111111111111111"] * 50),
    " ".join("4111111111111111"), "-".join("4111111111111111"),
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def confirmed(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_personal_data_equals_plain_patterns(spark):
    found = {r.doc_id: r for r in pii.find_personal_data(documents(spark, enumerate(PERSONAL))).collect()}
    assert len(found) == len(PERSONAL)
    for i, text in enumerate(PERSONAL):
        spans = [
            f"{kind}:{m.start()}:{m.end()}"
            for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text or "") if confirmed(kind, m.group())
        ]
        assert found[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), text
        assert found[i].n_card == sum(s.startswith("card") for s in spans)


def test_personal_data_needs_checksum_or_context(spark):
    # Made-up numbers: a published sample IBAN, the same with a wrong digit, and a number with and without its context.
    texts = ["to GB82 WEST 1234 5698 7654 32", "to GB83 WEST 1234 5698 7654 32", "ssn 123-45-6789", "part 123-45-6789"]
    found = pii.find_personal_data(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    assert [r.spans for r in found] == ["iban:3:30", "", "ssn:4:15", ""]


def test_masking_replaces_spans_and_keeps_the_rest(spark):
    long = "é😀 a@b.cc and 1.2.3.4! " + "x" * 5000
    texts = ["é a@b.cc and 1.2.3.4!", "clean", None, "", long * 300, "+1.2.3.4.5678 end"]
    masked = documents(spark, enumerate(texts)).orderBy("doc_id").select(pii.mask_personal_data(F.col("text"))).collect()
    hidden = long.replace("a@b.cc", "[EMAIL]").replace("1.2.3.4", "[IP]")
    assert [r[0] for r in masked] == ["é [EMAIL] and [IP]!", "clean", None, "", hidden * 300, "[PHONE] end"]


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0d]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_links_equal_brute_force(spark):
    base = [sentence("aa", s, 60) for s in range(12)]
    texts = base + base[:4] + [t + " extra" for t in base[:8]] + [t[:-2] for t in base] + [None, "", " \n", "One", "one  ", "ÀB c"]
    ids = [100 - i for i in range(len(texts))]
    got = simhash.near_duplicates(documents(spark, zip(ids, texts)), max_bits=2).collect()
    prints = dict(zip(ids, map(plain_fingerprint, texts)))
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    component = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            component[a] = min(component[b] for b in ids if (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in got} == component


def test_bk_tree_finds_all_within_radius():
    rng = np.random.default_rng(1)
    values = [int(v) for v in rng.integers(0, 1 << 12, 300)]
    tree = simhash.BKTree(values[0])
    for value in values[1:]:
        tree.add(value)
    for value in values[:50]:
        assert sorted(tree.within(value, 2)) == sorted(v for v in values if (v ^ value).bit_count() <= 2)


def test_simhash_of_no_documents(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_language_is_learned_and_undetermined_without_letters(spark):
    rows = [(i, sentence(lang, i), lang) for i, lang in enumerate(["aa", "bb"] * 30)] + [(None, "x", "aa"), (99, None, None)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, sentence("aa", 500)), (2, sentence("bb", 501)), (3, "12 !?"), (4, None), (5, ""), (6, sentence("bb", 1, 20000))]
    docs = documents(spark, asked).select("doc_id", language.language_column(model, F.col("text")).alias("found"))
    found = {r.doc_id: r.found for r in docs.collect()}
    assert [found[i].lang_pred for i in range(1, 7)] == ["aa", "bb", "und", "und", "und", "bb"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_nothing_labelled_means_undetermined(spark):
    model = language.learn_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert documents(spark, [(1, "words")]).select(language.language_column(model, F.col("text"))["lang_pred"]).first()[0] == "und"


def test_quality_learned_from_positives_only(spark):
    junk = ["### $$$ %%% " * 20, "| a | b | c " * 30, "WORD!! " * 40]
    rows = [(i, sentence("aa", i, 60 + i % 50) + ".") for i in range(240)] + [(1000 + i, junk[i % 3] + str(i)) for i in range(60)]
    labels = spark.createDataFrame([(i, 1) for i in range(0, 120)] + [(None, 1), (5, 1)], "doc_id long, quality int")
    docs = documents(spark, rows + [(2000, None), (2001, "")])
    scores = dict(docs.select("doc_id", quality.quality_column(quality.train_quality(docs, labels), F.col("text"))).collect())
    assert np.mean([scores[i] >= 0.7 for i in range(120, 240)]) > 0.95
    assert np.mean([scores[1000 + i] < 0.7 for i in range(60)]) > 0.95
    assert scores[2000] == scores[2001] == 0


def test_quality_without_labels_keeps_texts(spark):
    docs = documents(spark, [(1, "words")])
    model = quality.train_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert docs.select(quality.quality_column(model, F.col("text"))).first()[0] == 1


def test_class_prior_of_a_known_mixture():
    rng = np.random.default_rng(3)
    positive, negative = rng.normal(2, 1, 4000), rng.normal(-2, 1, 4000)
    assert quality.class_prior(positive[:2000], np.concatenate([positive[2000:], negative[:500]])) == pytest.approx(0.8, abs=0.05)


PAGE = """<html><head><title>no</title><style>p{}</style></head><body><nav><ul><li>Home</li><li>News</li></ul></nav>
<div class="cookie-notice">We use cookies</div><article><h1>A &lt;title&gt;</h1><p>First <b>bold
text</b> &amp; more.<br>Next line<p>Short.<div class="ad">Buy now</div><p>After the advert, text goes on.</article>
<section id="comments"><p>I disagree strongly with all of this text, says a reader.</p></section>
<script>var t = "</p><p>not text</p>";</script><footer>&copy; us</footer></body></html>"""


def test_page_text_is_the_article_alone():
    assert html.main_text(PAGE) == "A <title> First bold text & more. Next line Short. After the advert, text goes on."
    assert html.main_text(None) == html.main_text("") == html.main_text("<p></p><script>x") == ""
    assert html.main_text("plain text") == "plain text"
    assert html.main_text("<div>" * 5000 + "deep" + "</div>" * 5000) == "deep"


DENSE = "Rain fell on the harbour all night, and by morning the boats lay low in the water, waiting."
LINKS = "<ul>" + "<li><a href='/x'>A rather long headline of some other story</a>" * 4 + "</ul>"


@pytest.mark.parametrize(
    "page, article",
    [
        (f"<p>{DENSE}<script>for(i=0;i<n;i++){{x()}}</script><p>End.", f"{DENSE} End."),
        (f'<div><p class="ad">Buy now<p>{DENSE}<p>End.</div>', f"{DENSE} End."),
        (f'<ul><li class="menu">Home<li class="menu">News<li>{DENSE}</ul>', DENSE),
        (f'<div class="page has-sidebar"><div class="sidebar">Tags</div><h1>Title</h1><p>{DENSE}</div>', f"Title {DENSE}"),
        (f"{LINKS}<div><h1>Title</h1><p>{DENSE}<p>End.</div><div>All rights reserved.</div>{LINKS}", f"Title {DENSE} End."),
        (f'<div><p>{DENSE * 9}</p><div class="ad">Buy now</div><p>End.</p></div>', f"{DENSE * 9} End."),
        (f'<div><div><p>{DENSE * 9}</div><div class="ad">Buy now</div><div><p>{DENSE}</div></div>', f"{DENSE * 9} {DENSE}"),
        (f"<div><div><p>{DENSE * 2}</div><div><h2>Last</h2><p>End.</div></div>", f"{DENSE * 2} Last End."),
        (f"<div><p>{DENSE * 9}</div>{LINKS}<div><p>{DENSE}</div>", f"{DENSE * 9} {DENSE}"),
        (f"<div><h2>First</h2><p>{DENSE}</div>{LINKS}<div><p>{DENSE * 9}</div>", f"First {DENSE} {DENSE * 9}"),
        (f"<article><p>{DENSE}</p><ul><li><a href='/s'>A source</a></li></ul></article>", f"{DENSE} A source"),
        (f"<header>Site</header><article><header><h1>Title</h1></header><p>{DENSE}</article>", f"Title {DENSE}"),
        (f'<div><p>{DENSE}<p class="share-price">It fell by two.</div>', f"{DENSE} It fell by two."),
        (f"<div>{DENSE} So we store cookies.</div><article><p>{DENSE}</article>", DENSE),
    ],
    ids=["script", "open paragraph", "open item", "wrapper", "plain menus", "short part", "split article", "short section",
         "links between", "short start", "sources", "title in header", "named paragraph", "plain notice"],
)
def test_page_text_is_whole_without_what_lies_beside(page, article):
    assert html.main_text(page) == article


def test_mix_reaches_targets_and_loses_nobody(spark):
    rows = [(i, sentence("aa" if i % 4 else "bb", i)) for i in range(200)]
    docs = documents(spark, rows + [(900, None), (901, ""), (None, sentence("bb", 3))])
    labelled = spark.createDataFrame([(i, "aa" if i % 4 else "bb") for i in range(100)] + [(5, None)], "doc_id long, domain string")
    model = mixing.learn_domains(docs, labelled)
    mixed = mixing.mix(docs, model, {"aa": 0.5, "bb": 0.5}, ["doc_id", "score"]).collect()
    assert len(mixed) == 203 and min(r.rate for r in mixed) >= 1 and min(r["copies"] for r in mixed) >= 1
    tokens = sum(np.array(r.memberships) * r.tokens * r.rate for r in mixed)
    assert tokens / tokens.sum() == pytest.approx([0.5, 0.5], abs=0.01)


def test_mix_rounds_exact_copies_one_by_one(spark):
    rare, common = sentence("bb", 1), [(i, sentence("aa", i)) for i in range(300)]
    docs = documents(spark, common + [(1000 + i, rare) for i in range(100)] + [(None, rare)] * 50 + [(7, rare)] * 50)
    labelled = spark.createDataFrame([(i, "aa") for i in range(100, 200)] + [(1000 + i, "bb") for i in range(50)], "doc_id long, domain string")
    mixed = mixing.mix(docs, mixing.learn_domains(docs, labelled), {"aa": 0.5, "bb": 0.5}, ["doc_id", "text"]).collect()
    for ids in ([None], [7], range(1000, 1100)):
        group = [r for r in mixed if r.row.text == rare and r.row.doc_id in ids]
        assert 1.3 < group[0].rate < 1.7
        assert np.mean([r["copies"] for r in group]) == pytest.approx(group[0].rate, abs=0.25)


def test_mix_without_domains_changes_nothing(spark):
    docs = documents(spark, [(1, "a b"), (2, None)])
    model = mixing.learn_domains(docs, spark.createDataFrame([], "doc_id long, domain string"))
    assert {r.rate for r in mixing.mix(docs, model, {"aa": 1.0}, ["doc_id"]).collect()} == {1.0}


@pytest.mark.parametrize("seed", range(4))
def test_packing_plan_places_every_piece_once(seed):
    rng = np.random.default_rng(seed)
    lengths = np.clip(rng.lognormal(3 + seed / 2, 1, 3000), 1, 256).astype(int).tolist()
    plan = packing.plan_packing(dict(Counter(lengths)), 256)
    held = defaultdict(list)
    for length, _, count, first, offset, each in plan.entries:
        for j in range(count):
            held[first + j // each].append((offset + j % each * length, length))
    assert Counter(length for pieces in held.values() for _, length in pieces) == Counter(lengths)
    for pieces in held.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    assert len(held) == plan.sequences <= -(-sum(lengths) // 256) * 1.02 + 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_packed_documents_keep_their_tokens(spark):
    import zlib

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", "a b", "two  spaces", " lead\n and \n\n lines \t x ", "ünï 😀 it's 1 234", "<|endoftext|> a", sentence("aa", 1, 900)]
    rows = packing.pack_documents(documents(spark, enumerate(texts)), size=64).collect()
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and sum(r.length for r in own) == len(ids)
        assert all(r.length == 64 for r in own[1:])
        for r in own:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
    used = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used[r.sequence_id]
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 64
