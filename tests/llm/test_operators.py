"""Each operator against a brute-force version, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import distinct_documents
from revista.llm import chunks, fingerprints, fluency, html, mixing, private, quality, repeats, similar, tokens, vectors, words
from revista.session import table_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts() -> list[str | None]:
    """Invented texts: copies, near copies, shared passages, short, empty, null and odd ones."""
    draw = random.Random(4)
    words = [f"w{k}" for k in range(400)]
    text = lambda n: [draw.choice(words) for _ in range(n)]
    passage, first = text(30), text(120)
    found: list[str | None] = [" ".join(first)] * 3
    for _ in range(12):
        copy = list(first)
        for _ in range(3):
            copy[draw.randrange(len(copy))] = "edited"
        found.append(" ".join(copy))
    found += [" ".join(text(20) + passage + text(40)) for _ in range(10)]
    found += [None, "", "  \n", "one", "ONE", "a b c", "A B c", "x y é\x85z", "w1 " * 900, "long " + "z" * 5000]
    return found


@pytest.fixture(scope="module")
def documents(spark):
    """Ids are in no order; two rows repeat; extra columns clash with those that operators add."""
    texts = made_up_texts()
    ids = random.Random(8).sample(range(1000), len(texts))
    rows = [(i, t, "en", [None, "a", "b"][k % 3], 0) for k, (i, t) in enumerate(zip(ids, texts, strict=True))]
    return spark.createDataFrame(rows, COLUMNS).withColumns({"score": F.lit("x"), "size": F.lit("y"), "node": F.lit(1)}).cache()


@pytest.fixture(scope="module")
def texts(documents) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in documents.collect()}


def test_similar_documents_equal_all_pairs(documents, texts, monkeypatch):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    classes = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    classes[a] = classes[b] = min(classes[a], classes[b])
    for block in (1024, 4):
        monkeypatch.setattr(similar, "BLOCK", block)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_classes(documents).collect()}
        assert got == {i: (len(sets[i]), classes[i]) for i in texts}


def test_stages_return_extra_columns_unchanged(documents, spark, sf001):
    added = ("score", "size", "source_size", "target", "copies", "rank", "row_key", "spans", "strict", "carried_columns")
    docs = documents.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in added}).cache()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, sf001)
        assert got.columns == docs.columns
        rows = got.select("doc_id", *added).collect()
        assert rows and all(row[name] == f"{name}{row.doc_id}" for row in rows for name in added)
    assert corpus_pipeline.encoded_documents(spark, docs, sf001).count() == docs.count()


def test_near_copies_go_by_row_not_by_id(spark):
    one, other, third = (" ".join(f"{name}{k}" for k in range(30)) for name in "abc")
    rows = [(2, one), (1, one), (2, other), (3, third), (3, third), (None, third), (None, "d"), (None, "d"), (4, None), (4, None)]
    kept = distinct_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert Counter(map(tuple, kept)) == Counter([(1, one), (2, other), (3, third), (None, "d"), (4, None), (4, None)])


def test_repeated_passages_equal_a_scan_in_order(documents, texts, monkeypatch):
    monkeypatch.setattr(chunks, "CHUNK_ROWS", 7)
    seen: set = set()
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.without_repeats(documents).collect()}
    for i in sorted(texts):
        words = WORD.findall(texts[i])
        windows = [tuple(words[k : k + 13]) for k in range(len(words) - 12)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(13)}
        seen.update(windows)
        assert got[i] == (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))


def test_fluency_prefers_words_that_follow_elsewhere(spark):
    known = ["the cat sat on the mat", "the cat sat on the hat", "the dog sat on the mat"]
    rows = [*enumerate(known), (7, "mat the on sat cat the"), (8, None)]
    got = {r.doc_id: r for r in fluency.with_fluency(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0].log_score > got[7].log_score
    assert (got[8].n_words, got[8].log_score) == (0, 0)


def test_fluency_equals_plain_counts_of_up_to_five_words(documents, texts, monkeypatch):
    monkeypatch.setattr(chunks, "CHUNK_ROWS", 7)
    split = {i: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text)) for i, text in texts.items()}
    grams = {i: Counter(tuple(words[k : k + n]) for n in range(1, 6) for k in range(len(words) - n + 1)) for i, words in split.items()}
    everywhere = sum(grams.values(), Counter())
    total = sum(map(len, split.values()))
    for row in fluency.with_fluency(documents).collect():
        words, others, want = split[row.doc_id], lambda gram: everywhere[gram] - grams[row.doc_id][gram], 0.0
        for k in range(len(words)):
            longest = min(k + 1, 5)
            n = next((n for n in range(longest, 1, -1) if others(tuple(words[k - n + 1 : k + 1]))), 1)
            gram = tuple(words[k - n + 1 : k + 1])
            share = others(gram) / others(gram[:-1]) if n > 1 else max(others(gram), 0.5) / total
            want += np.log(share * 0.4 ** (longest - n))
        assert row.log_score == pytest.approx(want)


def test_fluency_replies_hold_counts_without_ngrams():
    keys = np.array([5, 9, 9, 70], np.uint64)
    packets = pa.concat_tables([fluency.counted(0, keys, 4), fluency.counted(1, keys[:2], 4)])
    replies = fluency.total(packets)
    assert set(replies["keys"].to_pylist()) == {b""}
    own = replies.filter(pa.compute.equal(replies["chunk"], 0))
    assert fluency.replied(own).tolist() == [1, 1, 0]


def test_hashing_a_large_batch_takes_memory_for_a_slice():
    texts = pa.array(["some words of a text " * 50] * 6000)
    for part in (part for _, part in words.slices(texts)):
        words.Words(part).hashes()  # tables of powers are made once
        break
    tracemalloc.start()
    for _, part in words.slices(texts):
        words.Words(part).hashes()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 << 20


def test_mix_meets_targets_and_reruns_agree(documents):
    mixed = mixing.mix_sources(documents)
    rows = mixed.select("doc_id", "source", "size", "source_size", "target", "copies").collect()
    assert sorted(rows, key=str) == sorted(mixing.mix_sources(documents).select(*rows[0].__fields__).collect(), key=str)
    assert len(rows) == documents.count()
    for source in (None, "a", "b"):
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert sum(r.copies * r.size for r in own) == pytest.approx(own[0].target, rel=0.1)
    assert all(0 <= r.copies <= 2 for r in rows)


def test_targets_share_out_what_exceeds_twice_a_source():
    targets = mixing.source_targets({"a": 10, "b": 1000, None: 90})
    assert targets == pytest.approx({"a": 20, "b": 1450, None: 180})
    assert mixing.source_targets({}) == {}


def test_fingerprints_follow_edits(documents, texts):
    got = {r.doc_id: r for r in fingerprints.compare_neighbours(documents).collect()}
    order = sorted(texts, reverse=True)
    for k, i in enumerate(order):
        changed = fingerprints.edited(texts[i], texts[order[(k + 1) % len(order)]])
        assert got[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
    assert len({got[i].fingerprint for i in texts if texts[i] == made_up_texts()[0]}) == 1


def test_a_kept_half_is_found_in_texts_of_any_words():
    draw = random.Random(6)
    texts = [" ".join(f"{draw.random()}" for _ in range(n)) for n in (20, 40, 80) for _ in range(100)] + ["same " * 40]
    changed = [fingerprints.edited(text, "other words " * 200) for text in texts]
    one, other = (fingerprints.piece_digests(pa.array(v, pa.large_string())) for v in (texts, changed))
    assert fingerprints.likeness(one, other).min() > 0
    alone = [fingerprints.piece_digests(pa.array([text], pa.large_string()))[0].tolist() for text in texts]
    assert alone == [digests.tolist() for digests in one]


def test_likeness_retries_until_all_differences_are_recovered():
    draw = np.random.default_rng(1)
    sets = [np.unique(draw.integers(0, 1 << 63, n, dtype=np.uint64)) for n in (0, 5, 3000)]
    assert fingerprints.likeness(sets, sets).tolist() == [1, 1, 1]
    assert fingerprints.likeness([sets[2], sets[0]], [sets[2][:1500], sets[1]]).tolist() == pytest.approx([2 / 3, 0])


def test_tokens_equal_the_library(documents, texts):
    library = pytest.importorskip("tokenizers")
    path = tokens.default_vocabulary()
    reference = library.Tokenizer.from_file(path)
    got = tokens.decode_tokens(tokens.encode_texts(documents, path), path)
    assert sorted(got.collect(), key=str) == sorted(tokens.encode_texts(documents, path, decode=True).collect(), key=str)
    for row in got.collect():
        want = reference.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == want
        assert row.decoded == reference.decode(want, skip_special_tokens=False)


def test_odd_characters_and_special_tokens_equal_the_library():
    library = pytest.importorskip("tokenizers")
    path, draw = tokens.default_vocabulary(), random.Random(1)
    odd = ["".join(draw.choice("aàéΣsS'’tdvelrm<|>endoftextß漢字 \n\x00🙂1२İǅ") for _ in range(40)) for _ in range(500)]
    odd += ["a <|endoftext|> b<|ENDOFTEXT|><|startoftext|>"]
    reference = library.Tokenizer.from_file(path).encode_batch(odd, add_special_tokens=False)
    got = tokens.WordPairEncoder(open(path, encoding="utf-8").read()).encode(odd)
    assert [g.tolist() for g in got] == [r.ids for r in reference]


def test_long_words_are_merged_like_short_ones(monkeypatch):
    draw = random.Random(9)
    words = ["".join(draw.choice("abcdehlnorstté") for _ in range(draw.randint(1, 60))) for _ in range(300)]
    encoder = tokens.WordPairEncoder(open(tokens.default_vocabulary(), encoding="utf-8").read())
    want = [encoder.merged(encoder.symbols("".join(encoder.bytes[b] for b in word.encode()) + "</w>")) for word in words]
    got = [encoder.merged_in_queue(encoder.symbols("".join(encoder.bytes[b] for b in word.encode()) + "</w>")) for word in words]
    assert got == want
    million = "".join(draw.choice("abcdefgh") for _ in range(1_000_000))
    assert encoder.decode(encoder.encode([million])[0]).replace(" ", "") == million + "</w>"
    monkeypatch.setattr(tokens, "REMEMBERED_CHARACTERS", 100)
    assert [ids.tolist() for ids in encoder.encode(words)] == [ids.tolist() for ids in encoder.encode(words)]


def strict(text: str) -> str:
    digits = lambda v: re.sub("[^0-9]", "", v)
    luhn = lambda d: sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(d))) % 10 == 0
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) < 256 for x in v.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    ]
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, pattern, check in rules for m in re.finditer(pattern, text) if check(m[0]))


def test_strict_spans_equal_plain_patterns(spark):
    # Made-up fragments that look like addresses and numbers.
    parts = ["a", "b.", "@", "1", "23", "4", "+", "-", " ", ".", "(", ")", "é", "🙂", "255", "com", "4111111111111111", "\n"]
    draw = random.Random(3)
    rows = [*enumerate("".join(draw.choice(parts) for _ in range(draw.randint(0, 60))) for _ in range(800)), (900, None), (901, "a@b.c+d@e.f")]
    found = private.with_spans(spark.createDataFrame(rows, "doc_id long, text string"), private.SpanModel())
    for row in found.select("text", private.listed(F.col("spans")).alias("spans")).collect():
        assert row.spans == strict(row.text or "")


def test_spans_in_long_texts(spark, monkeypatch):
    # Made-up fragments that look like addresses, numbers and keys.
    parts = ["ann", "@", "b.com", "10.0.0.1", " ", " ", "+49 30 1234567", "555 0100 200", "x [at] y", "k3y_" * 6, "é", "token=", "4111111111111111"]
    draw = random.Random(5)
    rows = [(k, "".join(draw.choice(parts) for _ in range(draw.randint(0, 80)))) for k in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(private, "BLOCK", 4)
    found = df.select("text", private.strict_spans(F.col("text")).alias("strict"), private.proposed_spans(F.col("text")).alias("proposed"))
    found = found.withColumn("compared", private.beside_strict(F.col("proposed"), F.col("strict")))
    known = 0
    for row in found.withColumn("clean", private.redacted(F.col("text"), F.concat("strict", "proposed"))).collect():
        assert all(row.text[s.start : s.end] == s.value and row.text[: s.start].endswith(s.front) for s in row.strict + row.proposed)
        want = [(s, any(t.start < s.end and s.start < t.end for t in row.strict)) for s in row.proposed]
        assert sorted(want) == sorted((r.span, r.known) for r in row.compared)
        known += sum(overlapping for _, overlapping in want)
        clean, done = "", 0
        for start, end, kind in sorted((s.start, s.end, s.kind) for s in row.strict + row.proposed):
            clean += row.text[done:start] + f"[{kind.upper()}]" if start >= done else ""
            done = max(done, end)
        assert row.clean == clean + row.text[done:]
    assert known > 100


def test_time_grows_with_the_text(spark):
    # Made-up addresses: 100,000 spans in one text.
    text = "from 10.0.0.1 by ann@example.com, \n" * 50_000
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    begun = time.monotonic()
    found = private.with_spans(df, private.SpanModel())
    row = found.select(F.size("spans").alias("n"), private.redacted(F.col("text"), F.col("spans")).alias("clean")).first()
    assert row.n == 100_000 and row.clean == "from [IP] by [EMAIL], \n" * 50_000
    assert time.monotonic() - begun < 60


def test_redaction_replaces_spans(spark):
    # A made-up address and number.
    df = spark.createDataFrame([("é ann@example.com, 10.0.0.1!",), (None,)], "text string")
    clean = private.with_spans(df, private.SpanModel()).select(private.redacted(F.col("text"), F.col("spans")).alias("t"))
    assert [r.t for r in clean.collect()] == ["é [EMAIL], [IP]!", None]


def test_kinds_missing_from_the_sample_are_redacted(spark, monkeypatch):
    # Made-up spelled-out addresses among made-up order numbers.
    rows = [(k, f"order 2024 {k:06d} 77 of today") for k in range(400)]
    monkeypatch.setattr(private, "SAMPLE_TEXTS", 40)
    place = F.pmod(F.xxhash64("doc_id", F.lit("spans")), F.lit(10))
    for rare in (30, 3):
        ids = [r.doc_id for r in spark.range(1000, 2000).selectExpr("id as doc_id").where(place != 0).limit(rare).collect()]
        df = spark.createDataFrame([*rows, *((i, "write to ann [at] example now") for i in ids)], "doc_id long, text string")
        found = private.with_spans(df, private.learn_spans(df)).where(F.size("spans") > 0)
        assert sorted(r.doc_id for r in found.collect()) == ids


def test_spans_of_one_label_are_learnt(spark):
    # Made-up spelled-out addresses.
    df = spark.createDataFrame([(k, f"write to ann{k} [at] example now") for k in range(30)], "doc_id long, text string")
    assert private.with_spans(df, private.learn_spans(df)).where(F.size("spans") == 1).count() == 30


def test_near_vectors_equal_all_pairs(spark, monkeypatch):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 8))
    rows = [(k, (centres[k % 6] + draw.normal(0, 0.12, 8)).astype(np.float32).tolist(), k % 2) for k in range(300)]
    rows += [(300, rows[0][1], 0), (301, None, 0), (302, [0.0] * 8, 0), (303, [float("nan")] * 8, 0), (304, [1.0, None], 0), (305, [1.0], 0), (306, rows[0][1], None)]
    monkeypatch.setattr(vectors, "CELL", 30)
    monkeypatch.setattr(vectors, "BLOCK", 16)
    got = {r.vec_id: r for r in vectors.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    valid = rows[:301]
    units = np.array([v for _, v, _ in valid], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([label for *_, label in valid])
    near = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    classes = np.arange(301)
    for _ in range(301):
        classes = np.where(near, classes, 999).min(1)
    assert near.sum() > 1000
    assert [(got[k].n_links, got[k].component_id) for k in range(301)] == [(int(near[k].sum()) - 1, int(classes[k])) for k in range(301)]
    assert all((got[k].n_links, got[k].component_id, got[k].kept) == (0, k, True) for k in range(301, 307))


def test_most_links_of_long_vectors_are_found(spark, monkeypatch):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(700, 64))
    near = centres[draw.integers(0, 700, 2500)] + draw.normal(0, 0.11, (2500, 64))
    one = centres[0] + draw.normal(0, 0.05, (500, 64))  # many near vectors, which no split may part
    rows = np.concatenate([near, one]).astype(np.float32)
    monkeypatch.setattr(vectors, "CELL", 50)
    monkeypatch.setattr(vectors, "SLICE", 400)
    df = spark.createDataFrame([(k, v.tolist(), 0) for k, v in enumerate(rows)], "vec_id long, embedding array<float>, label int")
    got = np.array([r.n_links for r in vectors.near_vector_groups(df).orderBy("vec_id").collect()])
    units = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    want = (units @ units.T >= 0.98).sum(1) - 1
    assert (got <= want).all() and (got[2500:] == want[2500:]).mean() > 0.9
    assert got[:2500].sum() > 0.97 * want[:2500].sum() > 1000


def test_pages_keep_their_layout():
    page = "<head><title>t</title></head><p>a<p>b <b>c<ul><li>x<li>y</ul><table><tr><th>Name<th>N<tr><td>long name<td>1</table><div hidden>no</div>&amp;<br>z"
    assert html.PageText(page).text == "a\n\nb c\n\n- x\n- y\n\nName       N\nlong name  1\n\n&\nz"
    assert html.PageText("").text == ""
    assert html.PageText("<div>" * 5000 + "deep").text == "deep"


def test_hidden_elements_stay_hidden_and_visible_parts_show():
    shown = lambda page: html.PageText(page).text
    for hidden in ("noscript", "template", 'span style="display:none"', "div hidden"):
        assert shown(f"<p>a<{hidden}><p>hidden<ul><li>no</ul></{hidden.split()[0]}>b").replace("\n", "") == "ab"
    assert shown("<p>a<noscript></p>no</noscript>b") == "ab"
    assert shown("<p hidden>no<p>yes") == "yes"
    assert shown("<div><span hidden>no</div>yes") == "yes"
    assert shown("<div style='visibility:hidden'>no <b style='visibility:visible'>yes <i>too</i></b> no</div>") == "yes too"
    assert shown("<div style='display:none'>no <b style='visibility:visible'>no</b></div>end") == "end"


def test_cells_span_columns_and_rows_and_lists_start_anywhere():
    page = "<table><tr><th colspan=2>Name and first name<th>Age<tr><td rowspan=2>Li<td>An<td>1<tr><td>Bo<td>2<tr><td style='display:none'>no<td>Wu<td>Cy<td>3</table>"
    assert html.PageText(page).text.split("\n") == ["Name and first name  Age", "Li  An               1", "    Bo               2", "Wu  Cy               3"]
    assert html.PageText("<ol start=5><li>a<li hidden>no<li>b<li value=9>c<li>d</ol>").text == "5. a\n6. b\n9. c\n10. d"
    assert html.PageText("<table><tr><td colspan=x rowspan=0>a<td colspan=999999999>b<tr><td>c</table>").text == "a  b\n   c"


def test_many_open_elements_take_time_in_proportion():
    begin = time.process_time()
    assert html.PageText("<b>" * 100_000 + "x").text == "x"
    assert html.PageText("<p><table><tr><td>" + "<i>" * 50_000 + "<div>y</u>" * 50_000).text.startswith("y y")
    assert time.process_time() - begin < 20


def test_a_head_ends_where_the_page_begins():
    assert html.PageText("<html><head><meta name=a><title>T</title><p>Text<p>more").text == "Text\n\nmore"
    assert html.PageText("<head>\n<title>T</title>\n<style>x</style>Text <b>more</b>").text == "Text more"
    assert html.PageText("<head><html><noscript><img alt=no></noscript><script>no</script></head><body>Text").text == "Text"


def test_formulas_drawings_and_forms_show_their_text():
    shown = lambda page: html.PageText(page).text
    formula = "<math><semantics><mrow><msup><mi>x</mi><mn>2</mn></msup><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow><annotation>no</annotation></semantics></math>"
    assert shown(f"<p>If {formula} holds") == "If x^2=1/2 holds"
    assert shown("<svg><title>no</title><desc>no</desc><defs><text>no</text></defs><path d='M0'/><text>North</text><text>South</text></svg>end") == "North\nSouth\nend"
    assert shown("a<textarea>one\n <b>two</b> &amp;</textarea>b") == "a\none\n <b>two</b> &\nb"
    assert shown("Size <select><option>S<option selected>M<option>L</select> only") == "Size M only"
    assert shown("<select><option disabled>no<option>S<option>M</select>") == "S"
    assert shown("<select multiple><option>S<option hidden>no<option>M</select>") == "S\nM"
    assert shown("<div hidden><select><option label=no>no</select><math><mi>no</mi></math></div>") == ""


def test_columns_after_a_long_cell_are_aligned():
    long = "long " * 20
    lines = html.PageText(f"<table><tr><td>{long}<td>1<tr><td>b<td>2</table>").text.split("\n")
    assert lines[0].index("1") == lines[1].index("2") == len(long.strip()) + 2


def test_quality_is_learnt(spark, sf001):
    scored = quality.document_quality(spark, sf001)
    labels = spark.read.parquet(table_path(sf001, "labels"))
    rows = Counter((r.quality, r.predicted) for r in scored.where("held_out").join(labels, "doc_id").where("quality is not null").collect())
    assert rows[0, 0] + rows[1, 1] > 0.85 * sum(rows.values())


def test_scores_do_not_depend_on_neighbours(texts):
    model, values = quality.ByteFilters(), list(texts.values())
    together = model.scores(pa.array(values))
    assert together.tolist() == pytest.approx([model.scores(pa.array([v]))[0] for v in values], abs=1e-6)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], COLUMNS)
    path = tokens.default_vocabulary()
    results = [
        quality.with_quality(none, quality.learn_quality(none, spark.createDataFrame([], "doc_id long, quality int"))),
        repeats.without_repeats(none),
        fluency.with_fluency(none),
        mixing.mix_sources(none),
        similar.similar_classes(none),
        fingerprints.compare_neighbours(none),
        tokens.encode_texts(none, path),
        private.with_spans(none, private.learn_spans(none)),
        vectors.near_vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")),
        html.with_page_text(none, "text"),
    ]
    assert [df.count() for df in results] == [0] * len(results)
