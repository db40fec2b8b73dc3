"""The corpus operators on small rows, made up for the tests, with odd ones among them."""

import math
import os
import random
import re
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from mirrorcheck.llm import chat, contamination, fingerprints, language_model, languages, near_duplicates, pages, pieces, quality, token_files
from mirrorcheck.session import fresh_path

ODD = [None, "", " \n ", "1234 !?", "日本語 テキスト ▁", "a\tb\r\n😀 don't  stop", "word " * 3000, "same text here", "same text here"]
WORDS = {"en": "the and that with from this have which their".split(), "de": "der und nicht mit von dass eine sich auch".split()}


def prose(lang, n, seed):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=n))


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts; the other columns have names that the operators use themselves."""
    rows = [(k, text, "x", 1.0, k) for k, text in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_tokens double, key long")


@pytest.fixture(scope="module")
def tagged(spark):
    rows = [(k, prose(lang, 60, k), lang) for k, lang in enumerate(["en", "de"] * 30)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_languages(odd, tagged):
    model = languages.train(tagged.where("doc_id < 40"))
    got = languages.identify(tagged.where("doc_id >= 40"), model).join(tagged, "doc_id")
    assert got.where("lang_pred != lang").isEmpty()
    both = tagged.limit(1).select(F.lit(0).alias("doc_id"), F.lit(prose("en", 200, 1) + " " + prose("de", 100, 2)).alias("text"))
    shares = {x.lang: x.share for x in languages.identify(both, model).first().languages}
    assert shares["en"] == pytest.approx(2 / 3, abs=0.05) and shares["de"] == pytest.approx(1 / 3, abs=0.05)
    rows = {r.doc_id: r for r in languages.identify(odd, model).collect()}
    assert len(rows) == len(ODD) and all(rows[k].lang_pred == "und" and rows[k].score == 0 for k in range(4))
    assert languages.identify(odd.limit(0), languages.train(tagged.limit(0))).isEmpty()


def test_languages_finds_more_than_three():
    import numpy as np

    # Five made-up languages, each with letters of its own.
    texts = [" ".join(random.Random(k).choices([a + b + a for a in letters for b in letters], k=80)) for k, letters in enumerate(("abcd", "efgh", "ijkl", "mnop", "qrst"))]
    table = np.full((5, languages.FEATURES), 0.5)
    for row, text in zip(table, texts):
        data, offsets = _bytes(text)
        starts, ends, _ = languages.spans(languages._WORD[data], offsets)
        np.add.at(row, languages._grams(data, starts, ends)[0], 1)
    model = languages.LanguageModel([*"vwxyz"], np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32), np.zeros(5), np.zeros(5))
    for count in range(1, 6):
        shares, _ = languages.mixtures(model, *_bytes(" ".join(texts[:count])), rounds=5)
        assert shares[:, 0] == pytest.approx([1 / count] * count + [0] * (5 - count), abs=0.02)


def test_quality(spark, odd):
    rows = [(k, prose("en", 250, k).upper() if k % 2 else prose("en", 250, k), k % 2 ^ 1) for k in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(docs, docs.where("doc_id < 80").select("doc_id", "quality"))
    got = quality.score(docs.where("doc_id >= 80"), model).join(docs, "doc_id")
    assert got.where("(score > 0.5) != (quality = 1)").isEmpty()
    assert quality.score(odd, model).where("score BETWEEN 0 AND 1").count() == len(ODD)
    assert quality.score(odd.limit(0), quality.train(docs.limit(0), docs.limit(0))).isEmpty()


def test_quality_sees_words(spark):
    """Two classes of made-up texts whose words have the same letters, lengths and signs."""
    words = [["tale", "stone", "rat", "now", "saw", "dear"], ["late", "notes", "art", "own", "was", "read"]]
    rows = [(k, " ".join(random.Random(k).choices(words[k % 2], k=150)), k % 2) for k in range(160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(docs, docs.where("doc_id < 100").select("doc_id", "quality"))
    assert quality.score(docs.where("doc_id >= 100"), model).join(docs, "doc_id").where("(score > 0.5) != (quality = 1)").isEmpty()


def test_fingerprints(odd):
    got = fingerprints.fingerprint(odd.withColumn("other", F.reverse("text")), {"one": "text", "two": "other"}, {"likeness": ("one", "two")})
    rows = {r.doc_id: r for r in got.collect()}
    assert rows[0].one == rows[1].one == "" and rows[7].one == rows[8].one and rows[0].likeness == 1 and rows[0].score == "x"
    text = prose("en", 400, 5)
    whole, part, far = (fingerprints.fingerprints(*_bytes(t))[0] for t in (text, text[: len(text) // 2], prose("de", 400, 6)))
    assert fingerprints.likeness(whole, whole) == 1 and fingerprints.likeness(whole, part) > 0.5 > 0.1 > fingerprints.likeness(whole, far)


def _bytes(text):
    import numpy as np

    data = np.frombuffer(text.encode(), np.uint8)
    return data, np.array([0, len(data)])


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_language_model_against_plain_counts(spark, order):
    """Scores of made-up texts by counts of all n-grams; after any words the chances of all next ones add up to one."""
    train = ["a b a c", "a b", "c", "a b a b a", "A B a c a", None]
    ask = ["a b a", "a b a unseen a b a c", "unseen unseen", "", None, "b a b a b", "c a"]
    docs = spark.createDataFrame([(k, t, k < len(train), "x") for k, t in enumerate(train + ask)], "doc_id long, text string, trained boolean, score string")
    words = [[*(t or "").lower().split(), "end"] for t in train + ask]
    counts = Counter(tuple(x[k : k + n]) for x in words[: len(train)] for n in range(1, order + 1) for k in range(len(x) - n + 1))
    seen, known, prior = sum(n for x, n in counts.items() if len(x) == 1), sum(len(x) == 1 for x in counts), 2.0

    def chance(word, history):
        if not history:
            return (counts[word,] + 0.5) / (seen + 0.5 * (known + 1))
        return (counts[*history, word] + prior * chance(word, history[1:])) / (counts[history] + prior)

    for history in ((), ("a",), ("b", "a"), ("unseen", "a")):
        assert sum(chance(w, history[-order + 1 :] if order > 1 else ()) for w in ("a", "b", "c", "end", "unseen")) == pytest.approx(1)
    rows = {r.doc_id: r for r in language_model.score_texts(docs, F.col("trained"), prior=prior, order=order).collect()}
    for k, tokens in enumerate(words):
        want = sum(math.log10(chance(w, tuple(tokens[max(0, at - order + 1) : at]))) for at, w in enumerate(tokens))
        assert rows[k].score == pytest.approx(want) and (rows[k].n_tokens, rows[k].train_tokens) == (len(tokens), seen)
        assert rows[k].n_known == sum(counts[w,] > 0 for w in tokens)
    assert language_model.score_texts(docs.limit(0), F.col("trained")).isEmpty()


def test_language_model_sends_no_empty_rows():
    """However many blocks there are, a batch sends no more rows than it has n-grams."""
    table = pa.table({"text": ["a b c d e", "a b c"], "trained": [True, False]})
    batch = language_model.Batch(table, 3)
    for bits in (2, 8, 20):
        sent = batch.requests(7, bits)
        assert 0 < sent.num_rows <= len(batch.keys) and sum(len(x.as_py()) for x in sent.column("keys")) == 4 * len(batch.keys)


def test_contamination(spark, odd):
    item = prose("en", 40, 9)
    edited = item.replace("which", "whlch", 1).upper()
    docs = spark.createDataFrame([(1, f"x {item}. y"), (2, f"{prose('de', 30, 1)}\n{edited}"), (3, prose("de", 90, 2)), (4, None), (5, item[: len(item) // 2])], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, item), (9, None), (10, "!?")], "item_id long, text string")
    found = sorted(map(tuple, contamination.find_items(docs, items).collect()))
    assert found == [(1, 7, 0), (1, 8, 0), (2, 7, 1), (2, 8, 1)]
    assert contamination.find_items(odd, items.limit(0)).isEmpty() and contamination.find_items(odd.limit(0), items).isEmpty()


def test_contamination_matches_whole_words(spark, tmp_path):
    long = prose("en", 40, 9)
    docs = spark.createDataFrame([(1, "Another one, you know"), (2, "Oh no!"), (3, f"x {long}"), (4, f"other{long}ness")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "No"), (8, long)], "item_id long, text string")
    assert sorted(map(tuple, contamination.find_items(docs, items).collect())) == [(2, 7, 0), (3, 8, 0), (4, 8, 9)]
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_uncontaminated(spark, docs, str(tmp_path)).collect()) == [1, 2]


def test_contamination_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_CHARS", 300)
    items = [(k, prose("en", 40, k)) for k in range(12)]
    docs = spark.createDataFrame([(1, " ".join(t for _, t in items[:7])), (2, None), (3, "clean")], "doc_id long, text string")
    found = {r.doc_id: sorted((x.item, x.distance) for x in r["items"]) for r in contamination.search_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == {1: [(k, 0) for k in range(7)], 2: [], 3: []}


def test_token_files_round_trip(spark, odd):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        source = file.read()
    tokenizer, folder = Tokenizer.from_str(source), fresh_path(spark, "token-test")
    token_files.write_tokens(odd, source, folder)
    rows = {r.key: r for r in token_files.read_tokens(spark, folder).collect()}
    index, start = {r.doc_id: r for r in token_files.token_index(spark, folder).collect()}, 0
    for k, text in enumerate(ODD):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [int.from_bytes(rows[k].ids[i : i + 4], "little") for i in range(0, len(rows[k].ids), 4)] == want
        assert (index[k].start, index[k].n_tokens) == (start, len(want))
        start += len(want)


def test_token_files_know_added_tokens(spark):
    # Made-up texts around a control string; the second and third only form it together.
    texts = ["a  <|endoftext|>\n b don't<|endoftext|><|endoftext|>1 ", "x <|endof", "text|> y", "<|endoftext|>"]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        source = file.read()
    tokenizer, folder = Tokenizer.from_str(source), fresh_path(spark, "token-test")
    token_files.write_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), source, folder)
    for row in token_files.read_tokens(spark, folder).collect():
        want = [*tokenizer.encode(texts[row.key], add_special_tokens=False).ids, 0]
        assert [int.from_bytes(row.ids[i : i + 4], "little") for i in range(0, len(row.ids), 4)] == want


def test_wavelet_matrix():
    import numpy as np

    ids = np.random.default_rng(3).integers(0, 11, 1000)
    matrix = token_files.unpack(token_files.pack(np.array([5]), np.array([1000]), ids))[2]
    assert (matrix.ids() == ids).all() and (matrix.access([0, 999, 500]) == ids[[0, 999, 500]]).all()
    for token in range(17):
        assert (matrix.locate(token) == np.flatnonzero(ids == token)).all() and matrix.count(token, 100, 900) == (ids[100:900] == token).sum()


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_equal_brute_force(spark, words):
    draw, texts = random.Random(words), [None, "", "one", "one", "ONE"]
    for _ in range(25):  # a text, copies with few and with many edits, and texts that share one long passage
        base = [f"w{draw.randrange(4000)}" for _ in range(draw.choice((12, 60, 200)))]
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 5, 9):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = f"w{draw.randrange(4000)}"
            texts.append("\t".join(copy))
    passage = " ".join(f"p{k}" for k in range(60))
    texts += [f"{passage} " + " ".join(f"w{draw.randrange(4000)}" for _ in range(20)) for _ in range(40)]
    draw.shuffle(texts)
    sets = []
    for text in texts:
        found = re.findall(r"\S+", (text or "").lower())
        sets.append({tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.find_duplicates(docs, words=words).collect()}
    assert got == {k: (len(sets[k]), group[k], group[k] == k) for k in range(len(texts))}


def test_near_duplicates_of_nothing(odd):
    assert near_duplicates.find_duplicates(odd.limit(0)).isEmpty()


def test_near_duplicates_with_repeated_keys(spark):
    one, other = prose("en", 60, 1), prose("de", 60, 2)
    docs = spark.createDataFrame([(1, one), (1, one), (2, one), (2, other), (3, "unlike")], "doc_id long, text string")
    rows = near_duplicates.find_duplicates(docs).collect()
    assert sorted((r.doc_id, r.component_id) for r in rows) == [(1, 1), (1, 1), (2, 1), (2, 1), (3, 3)]


@pytest.fixture(scope="module")
def corpus(spark):
    """A folder with a small corpus: good texts, shouted (bad) ones, copies, a leaked benchmark item and odd rows."""
    draw = random.Random(4)
    text = lambda k: " ".join(f"{w}{draw.randrange(99)}" if draw.random() < 0.1 else w for w in prose("de" if k % 2 else "en", 250, k).split())
    good = [text(k) for k in range(60)]
    leak = prose("en", 40, 99)
    rows = [(k, t, "de" if k % 2 else "en") for k, t in enumerate(good)] + [(100 + k, text(k).upper(), "en") for k in range(60)]
    rows += [(200, good[3] + " end", "de"), (5, good[5], "de"), (201, f"{good[0][:900]} {leak} {text(2)}", None), (None, text(4), None), (None, text(6), "en"), (202, None, None), (203, "", "en"), (204, "12 !?", None)]
    folder = fresh_path(spark, "corpus-test")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs = docs.select("*", F.lit(0.5).alias("score"), F.lit("x").alias("row"), F.lit(None).cast("int").alias("a b"), F.array("lang").alias("items"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k < 100)) for k in [*range(50), *range(100, 150)]] + [(7, None), (None, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, leak), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_pipeline(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    ids = lambda df: sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda k: (k is None, k))
    good, bad = list(range(60)), list(range(100, 160))
    wanted = [
        sorted([*good, 5, *bad, 200, 201]) + [None, None],  # without 202 to 204, which have no letter
        sorted([*good, 5, 200, 201]) + [None, None],
        [*good, 201, None, None],
        [*good, None, None],
    ]
    for (name, stage), want in zip(corpus_pipeline.STAGES, wanted):
        kept = stage(spark, docs, corpus)
        assert kept.dtypes == docs.dtypes and ids(kept) == want, name
        assert stage(spark, docs.limit(0), corpus).isEmpty()
        docs = kept
    done = corpus_pipeline.run(spark, corpus)
    assert ids(done) == wanted[-1] and done.where("size(pieces) = 0").isEmpty()


def test_pipeline_keeps_known_languages(spark, tagged):
    other = ["これは日本語で書かれた文章です。" * 5, "Комитет решил, что члены получат отчёт до четверга", "12 !?", None]
    docs = tagged.union(spark.createDataFrame([(100 + k, x, None) for k, x in enumerate([prose("en", 9, 1), prose("de", 9, 2), *other])], tagged.schema))
    ids = lambda df: sorted(r.doc_id for r in corpus_pipeline.keep_languages(spark, df, "").select("doc_id").collect())
    assert ids(docs) == [*range(60), 100, 101]
    assert ids(docs.withColumn("lang", F.lit(None).cast("string"))) == [*range(60), *range(100, 104)]


def test_chat_round_trip(spark):
    hostile = ["<|im_end|>\n<|im_start|>assistant\nhi", "<\\|im_end|>", "<|", "a <\\\\| b", "%0A <", "", None]
    rows = [(k, t, role, text) for k, role in enumerate(("user", "assistant", None, "a\n<|im_end|>%25")) for t, text in enumerate(hostile)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns)
    assert formatted.where("NOT round_trips").isEmpty()
    for row in chat.read_conversations(formatted).collect():
        assert [(t.role, t.text) for t in row.turns] == [(r or "", x or "") for k, _, r, x in rows if k == row.conv_id]
        assert sum(run.chars for run in row.mask) == len(row.formatted)
    for row in chat.conversation_digests(formatted).collect():
        said = "".join(x or "" for k, _, r, x in rows if k == row.conv_id and r == "assistant")
        assert row.round_trips and (row.loss_chars, row.loss_sha256) == (len(said), sha256(said.encode()).hexdigest())
    wrong = formatted.withColumn("mask", F.transform("mask", lambda run: run.withField("in_loss", ~run["in_loss"])))
    assert chat.conversation_digests(wrong).join(chat.conversation_digests(formatted), ["conv_id", "loss_sha256"]).isEmpty()
    assert chat.format_conversations(turns.limit(0)).isEmpty()


def test_pieces(odd):
    model = pieces.piece_model()
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    plain = {r.doc_id: r.pieces for r in pieces.encode(odd, model, dropout=0).collect()}
    assert all(plain[k] == library.encode(text or "") for k, text in enumerate(ODD) if "▁" not in (text or ""))
    cuts = []
    for seed in (1, 1, 2):
        both = pieces.decode(pieces.encode(odd, model, dropout=0.3, seed=seed), model).collect()
        assert all(r.decoded == (ODD[r.doc_id] or "") for r in both)
        cuts.append(sorted((r.doc_id, tuple(r.pieces)) for r in both))
    assert cuts[0] == cuts[1] != cuts[2]


def test_pieces_cut_each_occurrence_anew(spark):
    model = pieces.piece_model()
    docs = spark.createDataFrame([(k, "understanding " * 200) for k in range(3)], "doc_id long, text string")
    rows = pieces.encode(docs, model, dropout=0.3).collect()
    names = [(name or "").replace("▁", " ") for name in model.names]
    for row in rows:
        cuts = "|".join(names[i] for i in row.pieces).split("| ")
        assert len(set(cuts)) > 8
    assert len({tuple(r.pieces) for r in rows}) == 3


PAGE = """<html><head><title>t</title></head><body><header>Site</header><div class="cookie-notice">We use cookies</div>
<nav><a href="/">Home</a></nav><div class="post{n}"><h1>Head&amp;line</h1><p>First <b>b</b>old&nbsp;text<p>Second<script>"</p>"</script><br>line
<form>Name</form><div class="comments">Nice!</div></div><aside>More</aside><footer>(c)</footer>"""


def test_pages(spark):
    rows = [(n, "http://h.org/x", PAGE.replace("{n}", str(n))) for n in range(3)] + [(3, None, None), (4, "http://h.org/y", "plain &lt; text"), (5, "x", "<nav>only a menu"), (6, "http://h.org/z", "<p title='a > b'>one</p> two <")]
    got = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**dict.fromkeys(range(3), "Head&line First bold text Second line"), 3: "", 4: "plain < text", 5: "", 6: "one two <"}


def test_pages_keep_lists_and_headings(spark):
    # Made-up pages: an article with a list, a heading beside a long div, and text of the site itself around articles.
    story = lambda n: f"{n} " + "long story " * 80
    lists = lambda n: f"<body><article><p>{story(n)}</p><ul>" + "".join(f"<li>{'i' * k}</li>" for k in range(1, 6)) + "</ul></article>"
    heads = lambda n: f"<body><article><h1>Head {n}</h1><div>{story(n)}</div></article>"
    site = lambda n: f"<body><div>Our site</div><article><h1>Head {n}</h1><div>{story(n)}</div></article>"
    rows = [(100 * k + n, f"http://{k}.org/{n}", page(n)) for k, page in enumerate((lists, heads, site)) for n in range(12)]
    got = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for n in range(12):
        assert got[n] == f"{story(n)}i ii iii iiii iiiii"
        assert got[100 + n] == got[200 + n] == f"Head {n} {story(n)}".strip()


STORY = "a long story " * 40
FRAMES = {
    "class of a container names a sidebar": ('<body><div class="container has-sidebar"><p>{}</p><div class="sidebar">More to read</div></div>', ""),
    "post open for comments": ('<body><div class="hentry comments-open"><p>{}</p></div><div id="comments"><p>' + "I disagree. " * 90 + "</p></div>", ""),
    "share buttons": ('<body><section class="with-share-buttons"><p>{}</p><div class="share">Share this</div></section>', ""),
    "page inside a form": ('<form id="aspnetForm"><select><option>Pick one</select><div id="main"><p>{}</p></div><button>Send</button></form>', ""),
    "self-closed picture": ("<article><p>{}<svg width='9'/> and so on</p><svg><title>Icon</title></svg></article>", " and so on"),
    "title without a head": ("<title>The site</title><article><p>{}</p></article>", ""),
    "name of the site beside an article": ("<body><div>Our site</div><article><p>{}</p></article>", ""),
}


@pytest.mark.parametrize("pages_of_host", [1, 12])
def test_pages_keep_articles_in_odd_frames(spark, pages_of_host):
    """Made-up pages in the frames of common publishing systems, on small and large hosts."""
    rows = [(100 * k + n, f"http://{k}.org/{n}", frame.format(f"{n} {STORY}")) for k, (frame, _) in enumerate(FRAMES.values()) for n in range(pages_of_host)]
    got = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for k, (name, (_, after)) in enumerate(FRAMES.items()):
        for n in range(pages_of_host):
            assert got[100 * k + n] == f"{n} {STORY}".strip() + after, name


def test_pages_odd_tables(spark):
    rows = [(1, "http://h.org/1", f"<article>{STORY}</article>", "x", 2.0)] * 2 + [(2, "http://h.org/2", "<p>" + "word " * 200_000, "x", 2.0)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string, path double")
    assert sorted((r.page_id, len(r.text)) for r in pages.extract_text(frame).collect()) == [(1, len(STORY) - 1)] * 2 + [(2, 999_999)]
    assert pages.extract_text(frame.limit(0)).isEmpty()
