"""Each operator against a plain version of the same rule, on small tables that the tests make up."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tillroll.llm import decontamination, disclosure, language_id, licences, line_spread, near_copies, packing, page_text, quality_rules, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ta re mi so lu ke na po vi du ga ro shé ñu".split()


def prose(seed: int, n: int) -> str:
    """Invented words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


#: Made-up rows that strain every operator: nulls, blanks, repeats, odd characters and a very long text.
ODD_TEXTS = [None, "", " \n\t ", "a", "a a a", "\n\n\n", "é ü \U0001f600", "!!! ### 123", prose(1, 60), prose(1, 60), prose(2, 60_000), "word " * 3000]


@pytest.fixture(scope="module")
def odd(spark):
    """The odd texts with a null and a repeated id, and columns whose names the operators use themselves."""
    rows = [(None if i == 3 else min(i, 10), t, None if i % 3 else "en", None if i % 4 else "s", None) for i, t in enumerate(ODD_TEXTS)]
    extra = {c: F.lit("kept") for c in ("key", "keys", "hits", "node", "print", "row", "found", "spans", "component", "stats", "number")}
    return spark.createDataFrame(rows, DOCUMENT).withColumns(extra)


def documents(spark, texts, sources=None):
    sources = sources or ["s"] * len(texts)
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, (t, s) in enumerate(zip(texts, sources))], DOCUMENT)


def plain_statistics(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_text_statistics(spark, odd):
    got = odd.select("text", quality_rules.text_statistics("text").alias("s")).collect()
    assert [tuple(r["s"])[:5] for r in got] == [plain_statistics(r["text"]) for r in got]


def test_rules_separate_flagged_rows(spark):
    good = [prose(i, 80) for i in range(60)]
    bad = [" ".join(w + "$$$" for w in prose(i, 80).split()) for i in range(100, 160)]
    docs = documents(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 60), 0) for i in range(0, 120, 2)] + [(None, 0, 0), (1, None, 0)], "doc_id long, quality int, toxic int")
    kept = {r["doc_id"] for r in quality_rules.keep_good(docs, labels).collect()}
    assert kept == set(range(60))
    assert quality_rules.keep_good(docs, labels.where("false")).count() == 120


def test_url_rules_and_exact_cascade(spark):
    urls = [
        ("https://A.Example.org/es/1?x", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("http://example.org/en/2#y", "example.org", "/en/2", "org/", "allow"),
        ("http://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
        ("ftp://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://m.free-bets.shop.net/a", "m.free-bets.shop.net", "/a", None, "block"),
        ("http://freebets.shop.net", "freebets.shop.net", "", None, "allow"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, u[0], "kept") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = url_filter.judge(pages, url_filter.build_cascade(url_filter.named_hosts(pages))).orderBy("page_id").collect()
    assert [(r["url"], r["host"], r["path"], r["rule"], r["verdict"]) for r in got] == urls
    keys = spark.range(20_000).select(F.concat(F.lit("h"), "id").alias("key"), (F.col("id") % 37 == 0).alias("listed"))
    cascade = url_filter.build_cascade(keys)
    assert len(cascade) > 1
    assert keys.where(url_filter.listed(F.col("key"), cascade) != F.col("listed")).count() == 0


def test_benchmark_passages(spark, odd):
    items = [prose(100 + i, 20 + 3 * i) for i in range(12)]
    changed = items[11].split()
    changed[1] = "other"
    texts = [prose(i, 50) + " " + items[i].upper().replace("É", "é").replace("Ñ", "ñ") + "\n" + prose(i + 50, 40) for i in range(5)]
    texts += [" ".join(changed), prose(900, 300), " ".join(items[7].split()[:12]), items[8] + " " + items[9]]
    benchmark = spark.createDataFrame([*enumerate(items), (77, None), (78, "too short"), (None, "x")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r for r in decontamination.benchmark_matches(documents(spark, texts), benchmark).collect()}
    assert set(got) == {(i, i) for i in range(5)} | {(5, 11), (8, 8), (8, 9)}
    assert got[3, 3]["first_word"] == 50 and got[3, 3]["n_words"] == 29 and got[3, 3]["similarity"] == 1
    assert 0.8 <= got[5, 11]["similarity"] < 1
    assert decontamination.benchmark_matches(odd, benchmark).count() == 0
    assert decontamination.drop_contaminated(odd, benchmark.where("false")).count() == len(ODD_TEXTS)


def test_shortened_benchmark_items_are_found(spark):
    item = prose(1, 59).split()
    texts = [" ".join(words) for words in (item[:-1], item[4:-4], item[:40], item[1:])]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontamination.benchmark_matches(documents(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["first_word"], r["n_words"], round(r["similarity"] * 55)) for r in found] == [(0, 0, 58, 54), (1, 0, 51, 47), (3, 0, 58, 54)]
    assert [r["doc_id"] for r in decontamination.drop_contaminated(documents(spark, texts), benchmark).collect()] == [2]


def test_contaminated_rows_go_whatever_their_id(spark):
    item, clean = prose(1, 60), prose(2, 60)
    rows = [(None, f"{clean} {item}"), (7, item), (7, clean), (8, None)]
    benchmark = spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")
    kept = decontamination.drop_contaminated(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert [tuple(r) for r in kept] == rows[2:]


def test_fingerprints_of_every_near_window_are_found():
    import numpy as np

    rng = np.random.default_rng(3)
    prints = rng.integers(0, 2**63, 300, dtype=np.uint64)
    near = prints.copy()
    for k in range(len(near)):
        for bit in rng.choice(64, k % 20, replace=False):
            near[k] ^= np.uint64(1 << int(bit))
    items = decontamination.Items(np.arange(300), prints[:, None], prints)
    found = set(zip(*(x.tolist() for x in items.near(near, 16))))
    assert found == {(i, j) for i in range(300) for j in range(300) if int(near[i] ^ prints[j]).bit_count() <= 16}


def test_language_of_held_out_documents(spark, sf001, odd):
    found = language_id.document_language(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text")
    long = found.join(truth, "doc_id").where("held_out and lang is not null and length(text) > 50").collect()
    assert len(long) > 50
    assert sum(r["lang"] == r["lang_pred"] for r in long) >= 0.98 * len(long)
    assert all(0 <= r["score"] <= 1 for r in long)
    guess = language_id.identify(odd, language_id.fit(odd.select("text", "lang")))
    assert {r["text"]: r["lang_pred"] for r in guess.collect()} == {t: "en" if re.search(r"[^\W\d_]", t or "") else "und" for t in ODD_TEXTS}
    assert set(odd.columns) <= set(guess.columns)
    nothing = language_id.identify(odd, language_id.fit(odd.where("false")))
    assert {(r["lang_pred"], r["score"]) for r in nothing.collect()} == {("und", 0.0)}


def test_codewords_are_far_apart():
    for n in range(2, 12):
        codes = language_id.codewords(n)
        assert min((codes[i] != codes[j]).sum() for i in range(n) for j in range(i)) >= codes.shape[1] / 3


def test_lines_on_many_sites_stay_once(spark, odd):
    texts = [f"{prose(i, 5)}\n  Common line. \n\nrare {i % 15}" for i in range(30)] + [None]
    sources = [f"s{i % 10}" for i in range(30)] + ["s1"]
    got = {r["doc_id"]: r for r in line_spread.drop_shared_lines(documents(spark, texts, sources)).collect()}
    assert got[0]["text"] == texts[0] and got[30]["text"] is None
    for i in range(1, 30):
        assert got[i]["text"] == f"{prose(i, 5)}\n\nrare {i % 15}" and got[i]["removed_lines"] == 1
    nine = documents(spark, texts, [f"s{i % 9}" for i in range(31)])
    assert line_spread.drop_shared_lines(nine).where("removed_lines > 0").count() == 0
    kept = line_spread.drop_shared_lines(odd)
    assert set(kept.columns) == {*odd.columns, "removed_lines"}
    assert Counter(r["text"] for r in kept.collect()) == Counter(ODD_TEXTS)


PAGES = {
    # Made-up pages in common layouts.
    "article": (
        '<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy now, today.</div>'
        "<article><h1>Big &amp; small</h1><p><b>First, a   line.<br><p>Second <i>par</i>t; longer, with more.</p></article><footer>&copy; us</footer></body></html>",
        "Big & small First, a line. Second part; longer, with more.",
    ),
    "divisions": (
        '<body><div id="menu"><ul><li>One<li>Two</ul></div><div class="page"><h1>Head</h1><div class="post"><p>A long enough sentence, with commas, stands here.</p>'
        '<ul><li>point one</li><li>point two</li></ul><p>Another one, also long, ends here.</p></div></div><div class="comments"><p>Nice, really, I agree with all of it!</p></div></body>',
        "Head A long enough sentence, with commas, stands here. point one point two Another one, also long, ends here.",
    ),
    "plain": ("just text &lt;here&gt;", "just text <here>"),
    "open comment": ("<p>Seen.</p><!-- never closed <p>hidden</p>", "Seen."),
    "deep": ("<div>" * 3000 + "bottom", "bottom"),
    "empty": ("", ""),
    "null": (None, ""),
}


def test_main_text(spark):
    pages = spark.createDataFrame([(k, html) for k, (html, _) in PAGES.items()], "name string, html string")
    got = {r["name"]: r["text"] for r in pages.select("name", page_text.extract_text("html").alias("text")).collect()}
    assert got == {k: text for k, (_, text) in PAGES.items()}


def test_wrappers_with_side_names_keep_the_article():
    # Made-up pages in common layouts.
    article = "<p>A long enough sentence, with commas, stands here.</p><p>Another one, also long, ends here.</p>"
    text = "Head A long enough sentence, with commas, stands here. Another one, also long, ends here."
    thread = '<div class="comments">' + "<p>Nice, really, I agree with all of it!</p>" * 9 + "</div>"
    menu = '<div class="menu"><a href="/">Home</a></div>'
    for page in (
        f'<body>{menu}<div class="has-sidebar"><h1>Head</h1>{article}</div></body>',
        f'<body>{menu}<h1>Head</h1><div class="has-sidebar">{article}</div></body>',
        f'<body>{menu}<article class="comments-open"><h1>Head</h1>{article}</article>{thread}</body>',
        f'<body><form action="/" id="page">{menu}<div class="has-sidebar"><h1>Head</h1>{article}{thread}</div></form></body>',
        f"<body>{menu}<div><h1>Head</h1>{article}</div>{thread}</body>",
    ):
        assert page_text.main_text(page) == text, page


def test_articles_in_several_sections_stay_whole():
    # Made-up pages in common layouts.
    long, short = ("<p>A long enough sentence, with commas, stands here.</p>" * n for n in (9, 1))
    menu = '<div class="menu"><a href="/">Home</a></div>'
    for tag in ("section", "div"):
        page = f"<body>{menu}<div><h1>Head</h1><{tag}>{long}</{tag}><{tag}>{short}</{tag}></div></body>"
        assert page_text.main_text(page) == " ".join(["Head"] + ["A long enough sentence, with commas, stands here."] * 10), tag


def test_broken_pages_are_read_once():
    import time

    start = time.time()
    for part in ("<a ", "<a x=\"", "<a x='>", "<!", "</", "<script ", "<p>x", "<a =", "<a \" ' "):
        page_text.main_text("<p>Seen, and kept.</p>" + part * (200_000 // len(part)))
    assert time.time() - start < 60
    assert page_text.main_text('<p title="a > b" id=x\'y>Seen.</p><p>5 < 6</p><a ') == "Seen. 5 < 6"


def test_main_text_is_the_whole_article(spark, sf001):
    from html import unescape

    pages = spark.read.parquet(f"{sf001}/pages.parquet").collect()
    blocks = re.compile(r"</?(?:p|h1|br)[^>]*>")
    for page in pages:
        article = re.search(r"<article>(.*)</article>", page["html"], re.S)[1]
        expected = re.sub(r"<[^>]*>", "", blocks.sub(" ", article))
        assert page_text.main_text(page["html"]).split() == unescape(expected).split()


def test_licence_notices(spark, odd):
    texts = [f"{prose(i, 30)}\n{prose(i + 500, 20)}" for i in range(60)]
    texts[3] += "\nReleased under the MIT License."
    texts[4] = "LICENSED under the Apache License, Version 2.0\n" + texts[4]
    texts[5] += "\nA fishing license is needed here, and the general public knows it."
    found = licences.licence_notices(documents(spark, texts)).collect()
    assert {(r["doc_id"], r["line"], r["licence"]) for r in found} == {(3, 2, "mit"), (4, 0, "apache")}
    assert licences.licence_notices(odd).count() == 0
    assert licences.licence_notices(odd.where("false")).count() == 0


def test_wrapped_licence_notices(spark):
    import textwrap

    texts = [f"{prose(i, 30)}\n{prose(i + 500, 20)}" for i in range(60)]
    expected = set()
    for i, (family, width, mark) in enumerate((f, w, m) for f in ("mit", "bsd", "gpl") for w in (30, 50, 76) for m in ("", "# ")):
        notice = textwrap.indent(textwrap.fill(licences.NOTICES[family][1] + " " + prose(i, 9), width), mark)
        texts[i] += f"\n\n{notice}\n\n{prose(i, 20)}"
        expected.add((i, 3, family))
    texts[40] += "\nReleased under the\nMIT License."
    texts[41] += "\nReleased under the\n\nMIT License."
    found = licences.licence_notices(documents(spark, texts)).collect()
    assert {(r["doc_id"], r["line"], r["licence"]) for r in found} == expected | {(40, 2, "mit")}
    assert len(found) == len(expected) + 1 and all(r["text"] in texts[r["doc_id"]] and "\n" in r["text"] for r in found)


def check_packing(texts, pieces, limits, tokens):
    ids = {i: tokens.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    assert set(by_doc) == set(ids)
    for doc, own in by_doc.items():
        at = 0
        for p in sorted(own, key=lambda p: p["start"]):
            assert p["start"] == at and p["length"] > 0 and p["doc_tokens"] == len(ids[doc])
            at += p["length"]
            assert p["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[doc][p["start"] : at]))
        assert at == len(ids[doc])
    padding = 0
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= limits.tokens and len(own) <= limits.segments and sum(p["loss_tokens"] for p in own) <= limits.loss_tokens
        padding += 0 if at.bit_count() == 1 else limits.tokens - at
    return padding / sum(map(len, ids.values()))


def test_packing_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokens = Tokenizer.from_file(path)
    texts = [t for t in ODD_TEXTS if t != ODD_TEXTS[10]] + [prose(i, 10 + i * i % 900) for i in range(300)]
    texts += ["It's <|endoftext|> <|ENDOFTEXT|> it'S. A.B, c.. d.,", "x\x1cy\x85z w", prose(5, 9000)]
    pieces = packing.pack_documents(documents(spark, texts)).collect()
    assert check_packing(texts, pieces, packing.Limits(), tokens) < 0.01
    tight = packing.Limits(tokens=256, segments=3, loss_tokens=200)
    check_packing(texts, packing.pack_examples(documents(spark, texts), path, tight).collect(), tight, tokens)
    prompted = documents(spark, texts).withColumn("prompt", F.lit("one two three"))
    first = packing.pack_examples(prompted, path).where("start = 0").first()
    assert first["loss_tokens"] == first["length"] - 3
    assert packing.pack_documents(documents(spark, [""]).where("false")).count() == 0


def plain_fingerprint(text):
    words = [w.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for w in WORD.findall(text or "")]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    smallest = dict.fromkeys(range(len(prints)))
    for start in range(len(prints)):
        if smallest[start] is None:
            smallest[start], todo = start, [start]
            while todo:
                one = todo.pop()
                for other in range(len(prints)):
                    if smallest[other] is None and (prints[one] ^ prints[other]).bit_count() <= radius:
                        smallest[other] = start
                        todo.append(other)
    return smallest


def test_near_copies(spark, odd):
    base = [prose(i, 400) for i in range(25)]
    texts = base + [re.sub(r"\w+", "new", t, count=1 + i % 4) for i, t in enumerate(base * 3)] + ["", None, "One", "one", "\n", "a b"]
    got = {r["doc_id"]: r for r in near_copies.near_copies(documents(spark, texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i]["print"] % 2**64 for i in range(len(texts))] == prints
    assert {i: got[i]["component"] for i in got} == plain_components(prints, 2)
    kept = {r["doc_id"] for r in near_copies.keep_one_of_each(documents(spark, texts)).collect()}
    assert kept == set(plain_components(prints, 2).values())
    assert near_copies.near_copies(odd).count() == len(ODD_TEXTS)
    assert near_copies.near_copies(odd.where("false")).count() == 0


def test_one_document_stays_of_each_group(spark):
    copy, other = prose(1, 300), prose(2, 300)
    rows = [(1, copy), (1, copy), (2, copy), (2, other), (None, copy), (None, prose(3, 300)), (None, prose(3, 300)), (4, None), (5, "")]
    kept = near_copies.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(repr, kept)) == sorted(f"Row(doc_id={i!r}, text={t!r})" for i, t in [(1, copy), (2, other), (None, prose(3, 300)), (4, None)])


def test_rows_without_id_link_their_near_copies(spark, monkeypatch):
    # Numbers stand for texts here: each is its own fingerprint.
    monkeypatch.setattr(near_copies, "simhash", lambda text, _: F.col(text).cast("long"))
    rows = [(1, "0"), (None, "3"), (2, "15"), (None, "4080"), (None, "4083"), (3, "1044480")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["print"]: r["component"] for r in near_copies.near_copies(docs).collect()}
    assert found == {0: 1, 3: 1, 15: 1, 4080: None, 4083: None, 1044480: 3}
    kept = near_copies.keep_one_of_each(docs).collect()
    assert sorted(r["doc_id"] or 0 for r in kept) == [0, 1, 3]


def test_links_form_long_chains(spark):
    rng = random.Random(9)
    chain = [rng.getrandbits(64)]
    for _ in range(60):
        chain.append(chain[-1] ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    prints = list(dict.fromkeys(chain + [rng.getrandbits(64) for _ in range(60)]))
    rng.shuffle(prints)
    frame = spark.createDataFrame([(i, p - 2**64 if p >> 63 else p) for i, p in enumerate(prints)], "node long, print long")
    linked = {r["node"]: r["component"] for r in near_copies.components(near_copies.link_fingerprints(frame)).collect()}
    expected = plain_components(prints, 2)
    assert {i: linked.get(i, i) for i in expected} == expected


def test_masks_cover_every_choice_of_bits():
    from itertools import combinations

    for radius in (1, 2, 3):
        clear = [~m for m in near_copies.covering_masks(radius, 3)]
        assert all(any(c & bits == bits for c in clear) for bits in (sum(1 << b for b in some) for some in combinations(range(0, 64, radius), radius)))
    assert max((~m % 2**64).bit_count() for m in near_copies.covering_masks(2)) <= 14


def plain_personal(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()]
        if 12 <= len(d) <= 19 and sum(x if k % 2 == 0 else sum(divmod(2 * x, 10)) for k, x in enumerate(d[::-1])) % 10 == 0:
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def test_personal_data_by_form(spark, odd):
    rng = random.Random(4)
    pieces = ["a@b.c", "é", "x.y@m-1.example.org", "@", ".", "10.0.0.1", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (202) 555-0143", "+", " ", "7", "-", "a@b", "\n"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 9)))
        chars = [len(text.encode()[:k].decode(errors="ignore")) for k in range(len(text.encode()) + 1)]
        assert [(chars[a], k, chars[b]) for a, k, b in disclosure.personal_spans(text.encode())] == plain_personal(text), text
    found = disclosure.find_disclosures(odd).collect()
    assert len(found) == len(ODD_TEXTS) and not any(r["personal"] or r["revealing"] for r in found)


def test_revealing_terms_are_removed(spark):
    # Made-up people: one nickname stands beside one address only, and nowhere else.
    texts = [f"{prose(i, 12)} Zorblax wrote from zz@mail.example on {prose(i + 70, 12)}" for i in range(6)]
    texts += [f"{prose(i, 30)} wrote from the house on {prose(i + 90, 9)}" for i in range(100, 160)]
    copies = [f"{prose(999, 12)} Quux is qq@mail.example here"] * 5
    clean = {r["doc_id"]: r["text"] for r in disclosure.sanitise(documents(spark, texts + copies)).collect()}
    for i, text in enumerate(texts):
        assert clean[i] == text.replace("Zorblax", "").replace("zz@mail.example", "[email]")
    assert clean[len(texts)] == copies[0].replace("qq@mail.example", "[email]")


def test_rare_entities_have_revealing_terms(spark):
    # Made-up person whose number occurs twice.
    texts = [f"{prose(i, 30)} came to the house on {prose(i + 90, 9)}" for i in range(100, 300)]
    texts += [f"came to the house on Monday, Zorblax +1 (202) 555-0143 {day}" for day in ("to the house", "on the house")]
    clean = [r["text"] for r in disclosure.sanitise(documents(spark, texts)).orderBy("doc_id").collect()]
    assert not any("Zorblax" in text for text in clean)
    assert clean[:200] == texts[:200] and "came to the house on" in clean[200]


def test_ordinary_rare_words_stay(spark):
    # Made-up corpus in which every text has words of its own, and some have an address.
    texts = [f"own{i} pair{i // 2} {prose(i, 20)} came home" + (f" u{i}@mail.example" if i % 10 == 0 else "") for i in range(600)]
    clean = {r["doc_id"]: r["text"] for r in disclosure.sanitise(documents(spark, texts)).collect()}
    assert clean == {i: re.sub(r"u\d+@mail.example", "[email]", text) for i, text in enumerate(texts)}


def test_revealing_terms_go_from_every_text(spark):
    # Made-up person: the nickname stands far from the address, and once in a text without it.
    texts = [f"Zorblax {prose(i, 14)} wrote from zz@mail.example" for i in range(6)] + [f"é {prose(7, 20)} Zorblax wrote"]
    texts += [f"{prose(i, 30)} wrote from the house" for i in range(100, 160)]
    clean = {r["doc_id"]: r["text"] for r in disclosure.sanitise(documents(spark, texts)).collect()}
    assert clean == {i: text.replace("Zorblax", "").replace("zz@mail.example", "[email]") for i, text in enumerate(texts)}
