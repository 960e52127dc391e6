"""Text operators against brute force, round trips and held-out accuracy, on small made-up tables."""

import hashlib
import pickle
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from exilio.llm import (fingerprints, html_text, language, links, packing, quality_rules, samples, simhash,
                        substring_dedup, token_files, tokens, toxicity, word_table)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = {"aa": "ka mo ti ru se".split(), "bb": "schl opf ung eit brz".split()}
SCHEMA = "doc_id long, text string, lang string, score string, hash string, sum string, rank string"


def prose(seed, words, language_name="aa"):
    """Invented words, so that no real text is needed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[language_name], k=rng.randint(1, 4))) for _ in range(words))


def odd_rows():
    """Nulls, empty and long texts, repeated rows and ids, and columns named like internal ones."""
    shared = prose(1, 60)
    texts = [shared, shared, prose(2, 30) + " " + shared, None, "", "  \n\t", "one", "two words", prose(3, 5000),
             shared[:-5] + "zz", "É ñ, ß. 😀 x\x00y\x1c.", " ".join(["same"] * 40), "a\n\nb\nb\nb\n a  b <|endoftext|>"]
    rows = [(i * 3, t, "aa", "x", "y", "z", "w") for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, shared, None, None, None, None, None), (6, prose(4, 20), "bb", "", "", "", "")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3).cache()


def by_id(rows):
    return sorted(rows, key=lambda r: tuple((x is not None, x) for x in r))


def test_near_duplicates_match_all_pairs(spark, docs):
    found = by_id(simhash.near_duplicates(docs).collect())
    prints = {}
    for doc_id, text, *_ in odd_rows():
        prints.setdefault(simhash.fingerprint(text), []).append(doc_id)
    root = {a: a for a in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    first = {r: min((i for a in prints if root[a] == r for i in prints[a] if i is not None), default=None) for r in root.values()}
    assert found == by_id([(i, f"{a:016x}", first[root[a]]) for a in prints for i in prints[a]])


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = [w.lower() for w in "A b C d".split()]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(2)]
    assert simhash.fingerprint("A b\nC  d") == hashes[0] & hashes[1]
    assert simhash.fingerprint(" ") == 0


def test_chains_of_flipped_bits_are_one_group(spark):
    rng = np.random.default_rng(5)
    values = [0]
    for _ in range(12):
        values.append(values[-1] ^ sum(1 << int(b) for b in rng.choice(63, 3, replace=False)))
    lonely = int("0123456789abcdef", 16)
    frame = spark.createDataFrame([(v,) for v in [*values, lonely]], "fp long")
    groups = {r.node: r.root for r in simhash.fingerprint_groups(frame).collect()}
    assert {groups[v] for v in values} == {min(values)} and lonely not in groups


def test_variants_of_fingerprints_are_not_broadcast(spark):
    """They look small to the planner, but are 64 times as many as the fingerprints."""
    sharing = simhash._sharing(spark.createDataFrame([(7,), (5,), (1 << 40,)], "fp long"))
    assert {(r.fp, r.hub) for r in sharing.collect()} >= {(7, 5), (5, 5)}
    assert "Broadcast" not in sharing._jdf.queryExecution().executedPlan().toString()


def test_near_duplicates_are_joined_without_broadcasts(spark):
    docs = spark.createDataFrame([(1, "a made-up text"), (2, "a made-up text"), (3, "another one of the test")], "doc_id long, text string")
    found = simhash.near_duplicates(docs)
    assert {(r.doc_id, r.component_id) for r in found.collect()} == {(1, 1), (2, 1), (3, 3)}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_unsettled_groups_raise(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long")
    with pytest.raises(RuntimeError):
        links.linked_groups(chain, max_rounds=1)


def test_one_near_duplicate_stays(spark, docs):
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(0) == 1 and 3 not in ids


@pytest.mark.parametrize("cells", [0, 1 << 20])
def test_repeated_passages_match_brute_force(docs, cells):
    found = substring_dedup.without_repeated_passages(docs, cells=cells).select("doc_id", "text", "dedup").collect()
    first = {}
    for doc_id, text, *_ in odd_rows():
        w = WORD.findall(text or "")
        for i in range(len(w) - 12) if doc_id is not None else ():
            key = tuple(w[i:i + 13])
            first[key] = min(first.get(key, doc_id), doc_id)
    assert len(found) == len(odd_rows())
    for doc_id, text, out in found:
        w = WORD.findall(text or "")
        cut = {i + k for i in range(len(w) - 12) if doc_id is not None and first[tuple(w[i:i + 13])] < doc_id for k in range(13)}
        left = " ".join(x for i, x in enumerate(w) if i not in cut)
        assert (out.n_words, out.n_removed) == (len(w), len(cut))
        assert out.kept_sha256 == hashlib.sha256(left.encode()).hexdigest()


def test_article_text():
    page = """<html><head><title>t</title></head><body><nav><a href=x>Menu, of, links</a></nav>
      <div class="ad">Buy, buy, buy this thing now, it is cheap</div><article><h1>Head &amp; line</h1>
      <p>First, with <b>bold
      words<br>and a break.<p>Second &lt;b&gt; one.</p><div class="comments"><p>I, too, think so</p></div></article>
      <footer>&copy; us</footer><script>var t = "</p>";</script></body>"""
    assert html_text.main_text(page) == "Head & line\nFirst, with bold words and a break.\nSecond <b> one."
    plain = "<div id=top><ul>" + "<li><a href=y>Link text</a>" * 9 + "</ul></div><div><p>" + "Words, more words. " * 9 + "</div>"
    assert html_text.main_text(plain) == ("Words, more words. " * 9).strip()
    assert html_text.main_text("<p>One, <span class=share-count>12</span>two") == "One, two"
    assert [html_text.main_text(x) for x in (None, "", "<", "<p", "</p></div>")] == ["", "", "<", "<p", ""]


LINES = [prose(i, 40) for i in range(5)]
TEXT = "".join(f"<p>{line}</p>" for line in LINES)


@pytest.mark.parametrize("page", [
    '<div class="layout has-sidebar"><div>{}</div><div class="sidebar"><p>Buy, buy</p></div></div>',
    '<div class="layout--sidebar-right"><article>{}</article><div id="comments"><article class="comment">I, too</article></div></div>',
    '<main class="no-sidebar">{}</main><div class="sidebar"><article><p>Read, this, too</p></article></div>',
    '<article class="post comments-open">{}</article><ol class="comment-list"><li><p>' + "I, too, think so. " * 200 + "</ol>",
    '<article class="post category-social">{}</article><div class="cookie-notice"><p>Cookies, cookies</p></div>',
    '<div class="page widget">{}</div><div class="ad"><p>Buy, buy</p></div>',
    '<div class="post tag-related">{}</div>'])
def test_class_names_do_not_remove_the_article(page):
    """Made-up pages whose wrappers are named after parts that lie beside the article."""
    assert html_text.main_text(page.replace("{}", TEXT)).split("\n") == LINES


@pytest.mark.parametrize("page", [
    "<header><h2>Site name</h2><p>Slogan, slogan</p></header><ul>" + "<li><a href=y>Link text</a>" * 9 + "</ul>{}<footer>Us</footer>",
    "<form action=x><input name=q><label>Search</label><div>{}</div><select><option>One</select></form>",
    "<form action=x><ul><li><a href=y>Link text</a></ul><article>{}</article><button>Send</button></form>",
    "<article>{}<form><p>Write, to, us</p></form><div class=social-links><a href=x>Share</a></div></article>"])
def test_headers_links_and_forms_go_without_the_article(page):
    """Made-up pages."""
    assert html_text.main_text(f"<html><body>{page.replace('{}', TEXT)}</body></html>").split("\n") == LINES


def test_a_topic_is_no_part_beside_the_article():
    """A made-up page."""
    page = f"<article>{TEXT}<section class=social-impact><h2>Impact</h2><p>It, too, counts.</p></section></article>"
    assert html_text.main_text(page).split("\n") == [*LINES, "Impact", "It, too, counts."]


@pytest.mark.parametrize("page", [
    "<div><h1>Head</h1></div><div><p>Lede, short.</p></div><div>{}</div><div><ul><li>One<li>Two</ul></div><p>The end.</p>",
    "<div><div>Head</div><div><div>Lede, short.</div><div>{}</div></div></div><div>One</div><div>Two</div>The end.",
    "Head<div>Lede, short.</div><div>{}</div><ul><li>One<li>Two</ul><ul><li><a href=x>More</a></ul><p>The end.</p>"])
def test_article_split_over_plain_containers(page):
    """Made-up pages without an article element; short parts lie beside the long one, lists of links around them."""
    menu = "<ul>" + "<li><a href=y>Link text</a>" * 9 + "</ul>"
    found = html_text.main_text(f"<div>{menu}</div>{page.replace('{}', TEXT)}<div>{menu}</div><div>Imprint</div>")
    assert found.split("\n") == ["Head", "Lede, short.", *LINES, "One", "Two", "The end."]


def encoded(name, texts, end=()):
    tokenizer = tokens.TextEncoder(tokens.tokenizer_definition(name)).tokenizer
    return [np.array([*x.ids, *end], "<u4").tobytes() for x in tokenizer.encode_batch(
        [t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_tokenizer(name):
    texts = [r[1] for r in odd_rows()] + ["  a  b", "x \n y\n\n  z", "it's 's hi<|ENDOFTEXT|>x", "ΑΣ, ΣΑΣ. İ, é ́a", " a ", "\r\n a"]
    assert tokens.TextEncoder(tokens.tokenizer_definition(name)).encode(texts) == encoded(name, texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_tokenizer_on_mixed_characters(name, monkeypatch):
    monkeypatch.setattr(tokens, "_KEPT_WORDS", 500)
    parts = ["a", "The", "É", "é", "ß", "ª", "µ", "İ", "Σ", "中", "1", "²", "'s", "'", ".", ",", "#", "$", "|", "<", ">", "&", "_",
             "<|endoftext|>", "<|ENDOFTEXT|>", " ", " ", " ", "  ", "\n", "\n", "\t", "\x1c", "\x85", "\xa0", "\u3000", "\u0301"]
    draw = random.Random(5)
    texts = ["".join(draw.choices(parts, k=draw.randrange(15))) for _ in range(5000)]
    encoder = tokens.TextEncoder(tokens.tokenizer_definition(name))
    for i in range(0, len(texts), 500):
        assert encoder.encode(texts[i:i + 500]) == encoded(name, texts[i:i + 500])


def test_encoder_learns_a_word_once(monkeypatch):
    """With or without closing marks, at the start of a text or line or within; a word out of use is forgotten."""
    encoder, learned = tokens.TextEncoder(tokens.tokenizer_definition("byte_bpe_50k.json"), 8), []
    monkeypatch.setattr(encoder, "_plain_ids", lambda words, own=encoder._plain_ids: learned.extend(words) or own(words))
    texts = ["One two.\nOne two, two!", "two One\nOne. two?!", "three four five six", "three seven eight nine ten", "three two"]
    assert [encoder.encode([x])[0] for x in texts] == encoded("byte_bpe_50k.json", texts)
    assert learned[:3] == ["\nOne", "two", "\ntwo"] and learned.count("two") == 2 and learned.count("\nthree") == 1


def test_token_files_round_trip(spark, docs, scratch):
    token_files.write_token_files(docs, tokens.tokenizer_definition("byte_bpe_50k.json"), f"{scratch}/ids")
    found = by_id(token_files.read_token_files(spark, f"{scratch}/ids").collect())
    rows = sorted(odd_rows(), key=lambda r: (r[0] is not None, r[0], r[1] or ""))
    want, start = [], 0
    for row, ids in zip(rows, encoded("byte_bpe_50k.json", [r[1] for r in rows], [2]), strict=True):
        want.append((row[0], start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert found == by_id(want)


def test_token_files_follow_the_ids(spark, docs, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_DOCUMENTS", 4)
    token_files.write_token_files(docs, tokens.tokenizer_definition("byte_bpe_50k.json"), f"{scratch}/ordered")
    files = spark.read.parquet(f"{scratch}/ordered").select("doc_ids", F.input_file_name().alias("name")).collect()
    assert len({r.name for r in files}) == 4
    found = [i for r in sorted(files, key=lambda r: r.name) for i in r.doc_ids]
    assert found == sorted((r[0] for r in odd_rows()), key=lambda i: (i is not None, i))


@pytest.mark.parametrize("count", [1, 511, 512, 513, 4095, 4096, 4097, 300_001, 1_200_001])
def test_blocks_decode_from_every_checkpoint(count):
    ids = np.minimum(np.random.default_rng(count).zipf(1.3, count), 50_000).astype(np.uint32)
    symbols, frequencies = token_files.frequency_table(ids)
    block = {**token_files.encode_block(ids, symbols, frequencies), "lengths": [count]}
    decoder = token_files.BlockDecoder(token_files.packed_table(symbols, frequencies))
    assert (decoder.ids(block) == ids).all()
    stretch = token_files.LANES * token_files.STRETCH_STEPS
    last = (count - 1) // stretch
    assert (decoder.stretch(block, last, count - last * stretch) == ids[last * stretch:]).all()
    block["checksums"] = b"\0" * len(block["checksums"])
    with pytest.raises(ValueError):
        decoder.ids(block)


def test_winnowing_matches_brute_force(docs):
    for row in docs.where("length(text) < 1000 OR text IS NULL").select("text", fingerprints.selected(F.col("text")).alias("f")).collect():
        raw, want = (row.text or "").encode(), []
        hashes = [xxhash.xxh64_intdigest(raw[i:i + fingerprints.K_GRAM], 42) & 0x7FFFFFFF
                  for i in range(max(1, len(raw) - fingerprints.K_GRAM + 1))]
        for i in range(max(1, len(hashes) - fingerprints.WINDOW + 1)):
            window = hashes[i:i + fingerprints.WINDOW]
            at = i + max(k for k, h in enumerate(window) if h == min(window))
            want += [(hashes[at], at)] if (hashes[at], at) not in want else []
        assert [tuple(x) for x in row.f] == want


def test_next_document_and_edit(docs):
    found = fingerprints.compared_with_next(docs).collect()
    rows = sorted(found, key=lambda r: (r.doc_id is not None, r.doc_id, r.text))
    assert len(rows) == len(odd_rows())
    for row, after in zip(rows, [*rows[1:], rows[0]], strict=True):
        quarter = len(row.text) // 4
        assert row.edited == row.text[:len(row.text) - quarter] + after.text[:quarter]
        assert row.next_fingerprint == after.fingerprint


def test_packing_is_whole_and_gapless(docs):
    found = packing.packed_documents(docs, tokens.tokenizer_definition("word_bpe_49k.json"), capacity=64).collect()
    ids = encoded("word_bpe_49k.json", [r[1] for r in odd_rows()], [1])
    want = [(r[0], p, p * 64, zlib.crc32(x[at:at + 256])) for r, x in zip(odd_rows(), ids, strict=True)
            for p, at in enumerate(range(0, len(x), 256))]
    assert by_id([(r.doc_id, r.piece, r.start, r.ids_crc32) for r in found]) == by_id(want)
    ends = {}
    for row in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 64 and len(ends) <= sum(len(x) // 4 for x in ids) / 64 + 2


@pytest.mark.parametrize("seed", range(6))
def test_placement_makes_the_sum_of_squares_smallest(seed):
    lengths = np.random.default_rng(seed).integers(1, 31, 300)
    sequence, offset = packing.place(lengths, 30)
    gaps = []

    def total(changed):
        left = [g for g in changed if g]
        return sum(left.count(g) ** 2 for g in set(left))

    for length, at, start in zip(lengths.tolist(), sequence.tolist(), offset.tolist(), strict=True):
        sums = {i: total([*gaps[:i], g - length, *gaps[i + 1:]]) for i, g in enumerate(gaps) if g >= length}
        if not sums:
            assert at == len(gaps)
            gaps.append(30)
        else:
            assert sums[at] == min(sums.values())
        assert start == 30 - gaps[at]
        gaps[at] -= length


def test_word_table_round_trip(docs):
    name = "word_bpe_49k.json"
    found = word_table.encoded_and_decoded(docs, tokens.tokenizer_definition(name), with_values=True).collect()
    tokenizer = tokens.TextEncoder(tokens.tokenizer_definition(name)).tokenizer
    ids = encoded(name, [r[1] for r in odd_rows()])
    want = [(r[0], x, tokenizer.decode(np.frombuffer(x, "<u4").tolist(), skip_special_tokens=False))
            for r, x in zip(odd_rows(), ids, strict=True)]
    assert by_id([(r.doc_id, bytes(r.ids), r.decoded) for r in found]) == by_id(want)


def test_quality_counts_match_brute_force(docs):
    for row in quality_rules.measures(docs).collect():
        w, windows = WORD.findall(row.text), {}
        for i in range(len(w) - 2):
            windows.setdefault(tuple(w[i:i + 3]), []).append(i)
        repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
        lines = [x for x in row.text.split("\n") if WORD.search(x)]
        assert row[2:] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", row.text)),
                           len(lines) - len(set(lines)), len(repeated))


def test_rule_order_does_not_change_verdicts(docs):
    measured, failed = quality_rules.measures(docs), quality_rules.rules()
    one, other = (measured.select("doc_id", "text", quality_rules.cascade(failed, order).alias("kept"))
                  for order in (list(failed), list(failed)[::-1]))
    assert by_id(one.collect()) == by_id(other.collect())
    assert any(r.kept for r in one.collect())


def test_sample_has_every_label_however_often_a_text_is_repeated(spark):
    """Made-up rows: one text has most of them, and each rare text is only there once."""
    texts = sorted((prose(i, 5) for i in range(40)), key=lambda t: xxhash.xxh64_intdigest(t.encode(), 42) % (1 << 30))
    rows = [(texts[0], "often")] * 500 + [(t, "rare") for t in texts[1:]]
    sample = samples.labelled_sample(spark.createDataFrame(rows, "text string, lang string"), "lang", 40, 1000)
    assert sorted(map(tuple, sample.values)) == sorted(set(rows))


def test_languages_of_unseen_texts(spark, docs):
    texts = [(i, prose(i, 40, x), x) for i in range(60) for x in SYLLABLES]
    model = language.language_model(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    unseen = [(prose(1000 + i, 15, x), x) for i in range(20) for x in SYLLABLES] + [(None, "und"), ("12 !", "und"), ("", "und")]
    found = spark.createDataFrame(unseen, "text string, truth string").withColumn("found", language.language_column(F.col("text"), model))
    assert all(r.found.lang == r.truth and 0 <= r.found.score <= 1 for r in found.collect())
    assert language.identified(docs, model).columns == docs.columns
    empty = language.language_model(docs.where("false"))
    assert {r[0].lang for r in docs.select(language.language_column(docs["text"], empty)).collect()} == {"und"}
    with_letters = sum(any(map(str.isalpha, r[1] or "")) for r in odd_rows())
    assert language.identified(docs, empty).count() == language.identified(docs, model).count() == with_letters


def test_toxic_words_are_found_in_long_texts(spark, docs):
    def marked(seed, words):
        """The insult is made up for the test."""
        listed = prose(seed, words).split()
        listed[random.Random(seed).randrange(words)] = "blurgh"
        return " ".join(listed)

    rows = [(i, marked(i, 60) if i % 3 == 0 else prose(i, 60), int(i % 3 == 0)) for i in range(240)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.toxicity_model(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert min(model.scores([marked(i, 900) for i in range(500, 510)])) >= toxicity.THRESHOLD
    assert max(model.scores([prose(i, 900) for i in range(500, 510)])) < toxicity.THRESHOLD
    assert model.scores([None, "", " "]).tolist() == [0, 0, 0]
    kept = toxicity.without_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == docs.count()


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    texts = ["bad word here", "good word there", "bad thing", "good thing"] * 3
    model = toxicity.fit_toxicity_model(texts, [1, 0, 1, 0] * 3, rounds=0)
    weights = model.weights
    weights["features"][1:] = rng.normal(size=weights["features"][1:].shape)
    windows = model.windows(["bad word there", "good thing", "word"])[0].T[:5]
    real, truth = windows > 0, np.array([1, 0, 1], bool)

    def loss():
        inputs = model.inputs(range(len(model._found)))[0][windows]
        p = toxicity._forward(weights, toxicity._both_ways(toxicity._read(weights, inputs)).transpose(0, 1, 3, 2), real)[0]
        return float(-np.mean(np.where(truth, np.log(p), np.log(1 - p))))

    inputs, known = model.inputs(range(len(model._found)))
    found, to_inputs = toxicity._gradients(weights, inputs[windows], real, truth)
    change = np.zeros_like(inputs)
    np.add.at(change, windows, to_inputs)
    found["features"] = model.to_features(known, change)
    assert set(found) == set(weights)
    for name, value in weights.items():
        for at in {int(np.abs(found[name]).argmax()), value.size - 1}:
            before, losses = value.flat[at], []
            for step in (1e-2, -1e-2):
                value.flat[at] = before + step
                losses.append(loss())
            value.flat[at] = before
            assert (losses[0] - losses[1]) / 2e-2 == pytest.approx(found[name].flat[at], abs=2e-3), name


def test_windows_score_alike_alone_and_together():
    texts = [prose(i, 70) for i in range(40)]
    model = toxicity.fit_toxicity_model(texts, [i % 2 for i in range(40)], rounds=1, passes=1)
    together = model.scores(texts)
    alone = [pickle.loads(pickle.dumps(model)).scores([t])[0] for t in texts]
    assert together == pytest.approx(alone, abs=1e-5)


def test_empty_tables(spark, docs, scratch):
    none, definition = docs.where("false"), tokens.tokenizer_definition("word_bpe_49k.json")
    token_files.write_token_files(none, definition, f"{scratch}/none")
    for out in (simhash.near_duplicates(none), substring_dedup.without_repeated_passages(none),
                packing.packed_documents(none, definition), word_table.encoded_and_decoded(none, definition),
                fingerprints.compared_with_next(none), quality_rules.judged(none),
                token_files.read_token_files(spark, f"{scratch}/none")):
        assert out.count() == 0
