"""The text operators against brute-force versions and exact round trips, on small rows with odd ones among them.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tickcast.llm import (byte_bpe, chat_trees, language, minhash_forest, page_text, quality_rules, repeated_passages,
                          source_mix, toxicity, vector_links)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string"
ODD_TEXTS = [None, "", " \n\t ", "word", "Word", "é😀  x\n\n  y ", "a b " * 400]


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def prose(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    own = [prose(rng, 150) for _ in range(12)]
    shared = prose(rng, 120)
    near = own[0].split()
    near[40] = "changed"
    return [*ODD_TEXTS, *own, own[1], own[1], " ".join(near), own[2] + " " + shared, shared + " " + own[3], own[4][:600] + own[4][:600]]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], DOCUMENTS).repartition(3)


def test_token_round_trip_equals_tiktoken(documents, texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = {t: i for i, t in enumerate(byte_bpe.read_ranks(path))}
    encoder = tiktoken.Encoding("own", pat_str=byte_bpe.PIECES, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.round_trip_digests(documents, path).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = encoder.encode_ordinary(text)
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha(np.array(ids, "<u4").tobytes()))
        assert row.decoded_sha256 == sha(text)
    encoded = byte_bpe.encode_texts(documents.filter("doc_id = 5"), path).first()
    assert encoded.token_starts[0] == 0 and encoded.token_starts[-1] < len(texts[5])


def test_repeated_passages_equal_a_scan_of_every_window(documents, texts):
    length, rows = 400, [*enumerate(texts), (len(texts) - 1, texts[-1])]
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[p:p + length] for _, b in data for p in range(len(b) - length + 1))
    expected = []
    for i, b in data:
        gone = np.zeros(len(b) + 1, bool)
        for p in range(len(b) - length + 1):
            if seen[b[p:p + length]] > 1:
                gone[p:p + length] = True
        kept = bytes(x for x, g in zip(b, gone) if not g)
        expected.append((i, len(b), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), sha(kept), kept.decode(errors="ignore")))
    assert sorted(map(tuple, repeated_passages.removal_digests(documents).collect())) == sorted(expected)


def test_first_copy_of_repeated_passages_stays(documents, texts):
    length, seen, expected = 400, set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - length + 1):
            if data[p:p + length] in seen:
                gone[p:p + length] = True
            seen.add(data[p:p + length])
        expected[i] = None if text is None else bytes(x for x, g in zip(data, gone) if not g).decode(errors="ignore")
    assert any(expected[i] != texts[i] for i in expected)
    rows = repeated_passages.without_repeats(documents).collect()
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: r.text for r in rows} == expected


def test_near_duplicate_groups_equal_all_pairs(documents, texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({*zip(words, words[1:])} or {*([tuple(words)] if words else [])})
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    for row in minhash_forest.near_duplicate_groups(documents, shingle_size=2).collect():
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), root[row.doc_id], root[row.doc_id] == row.doc_id)


def test_separately_edited_copies_join_their_original(spark):
    rng = random.Random(3)
    original = prose(rng, 300).split()
    copies = [[*original] for _ in range(1000)]
    for copy in copies:
        for place in rng.sample(range(1, 299), 14):
            copy[place] = prose(rng, 1, "uvwxyz") + "-"
    rows = [(i, " ".join(t)) for i, t in enumerate([original, *copies])]
    found = minhash_forest.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), shingle_size=2).collect()
    assert sum(r.component_id == 0 for r in found) == 1001


def test_first_of_groups_judges_each_text_that_shares_an_id_or_has_none(spark):
    rng = random.Random(8)
    a, b, c, d, e = (prose(rng, 80) for _ in range(5))
    rows = [(None, a), (None, b), (None, b + " end"), (1, c), (2, c + " end"), (2, d), (2, e), (2, e), (2, " "), (None, None)]
    left = minhash_forest.first_of_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    ends = [r for r in left if r.text in (b, b + " end")]
    assert len(ends) == 1 and ends[0].doc_id is None
    others = [(None, a), (1, c), (2, d), (2, e), (2, " "), (None, None)]
    assert sorted(map(str, map(tuple, (r for r in left if r not in ends)))) == sorted(map(str, others))


@pytest.mark.parametrize("percent", [50, 80])
def test_linking_pairs_connect_what_all_pairs_connect(percent):
    rng = np.random.default_rng(6)
    sets = [np.unique(rng.integers(0, 60, rng.integers(1, 40)) + 100 * (i % 3)).astype(np.uint64) for i in range(90)]
    sets += [np.union1d(s[1:], [np.uint64(999)]) for s in sets]

    def roots(links):
        root = list(range(len(sets)))
        for a, b in links:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
        return root

    similar = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
               if 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b))]
    found = minhash_forest.linking_pairs(sets, np.arange(len(sets)), percent)
    assert set(found) <= {*similar, *[(b, a) for a, b in similar]} and roots(found) == roots(similar)


def test_mixture_meets_its_targets(documents):
    rows = source_mix.mixture(documents).collect()
    total = sum(r["size"] for r in rows)
    targets = {(r.source_size, r.target) for r in rows}
    assert sum(t for _, t in targets) == pytest.approx(total)
    for size, target in targets:
        taken = sum(r.taken for r in rows if r.source_size == size)
        longest = max(r["size"] for r in rows if r.source_size == size)
        assert abs(taken - target) <= longest / 2 and target <= 3 * size  # copies are whole
    assert all(r.taken in (0, r["size"], 2 * r["size"], 3 * r["size"]) for r in rows)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, 30, "abcde" if i % 2 else "vwxyz"), "aa" if i % 2 else "bb", None, 0, "") for i in range(120)]
    rows += [(200, None, "aa", None, 0, ""), (201, "12 34 !", None, None, 0, "")]
    found = {r.doc_id: r for r in language.language_predictions(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, *_ in rows[:120])
    assert found[200].lang_pred == found[201].lang_pred == "und" and any(r.held_out for r in found.values())


def test_a_rare_language_is_learnt_and_own_columns_stay(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, 20, "vwxyz" if i % 100 == 0 else "abcde"), "rare" if i % 100 == 0 else "common", f"own {i}") for i in range(1200)]
    rows += [(2000, "\u00bd \u00b2 \u2167", None, "no letter")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string")
    model = language.LanguageModel.train(documents, documents=20)
    found = {r.doc_id: r.lang_pred for r in language.identify(documents, model).collect()}
    assert found == {i: lang or "und" for i, _, lang, _ in rows}
    kept = language.with_known_language(documents).collect()
    assert sorted(map(tuple, kept)) == sorted(rows[:-1])


def test_quality_counts(documents, texts):
    model = quality_rules.QualityModel(np.zeros(3 << quality_rules.TABLE_BITS, np.float32))
    for row in quality_rules.quality_report(documents, model).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 200 else None
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert again is None or row.n_repeat_words == len(again)
        assert row.kept == (not row.base_failed)


def test_toxic_terms_are_found_by_nearest_examples(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, 40) + (" zorgly quixpan" if i % 5 == 0 else ""), None, None, 0, "") for i in range(200)] + [(900, None, None, None, 0, "")]
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    found = toxicity.toxicity_predictions(spark.createDataFrame(rows, DOCUMENTS), labels).collect()
    held = [r for r in found if r.held_out and r.doc_id < 200]
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in found)


def test_few_toxic_examples_suffice_and_every_text_has_neighbours(spark):
    """Made-up texts; three labelled ones hold the toxic word."""
    rng = random.Random(12)
    known = [i for i in range(400) if zlib.crc32(str(i).encode()) % 4 != 2]
    held = [i for i in range(400) if i not in known]
    toxic = {*known[:3], *held[:5]}
    rows = [(i, prose(rng, 40, "abc") + (" zorgly" if i in toxic else ""), None, None, 0, "") for i in range(400)]
    labels = spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(400)], "doc_id long, quality int, toxic int")
    found = toxicity.toxicity_predictions(spark.createDataFrame(rows, DOCUMENTS), labels).filter("held_out").collect()
    assert {r.doc_id for r in found if r.predicted} == {*held[:5]} and all(r.examples for r in found)


def test_nearest_examples_equal_those_of_all_cosines():
    rng = np.random.default_rng(1)
    examples = [(i, i % 2, {int(t): int(rng.integers(1, 4)) for t in rng.choice(30, 5, replace=False)}) for i in range(400)]
    index = toxicity.ExampleIndex({f"t{i}": 10 + i for i in range(30)}, examples, 500, 200)
    vectors = np.zeros((400, 30))
    for i, _, counts in examples:
        vectors[i][index.vector(counts)[0]] = index.vector(counts)[1]
    for i in range(0, 400, 25):
        _, cosines = index.nearest(examples[i][2])
        assert np.allclose(cosines, np.sort(vectors @ vectors[i])[::-1][:toxicity.NEIGHBOURS])


def test_calibration_turns_votes_into_rates():
    rng = np.random.default_rng(7)
    votes = rng.uniform(0.02, 0.98, 4000)
    toxic = rng.random(4000) < votes ** 3       # votes of this made-up model are far too high
    slope, shift = toxicity.calibration(votes, toxic.astype(float))
    found = toxicity.calibrated(votes, slope, shift)
    for low in (0.0, 0.25, 0.5, 0.75):
        part = (votes >= low) & (votes < low + 0.25)
        assert abs(found[part].mean() - toxic[part].mean()) < 0.05
    assert toxicity.calibration(np.zeros(0), np.zeros(0)) == (1.0, 0.0)


@pytest.mark.parametrize("block", [2048, 20])
def test_vector_links_equal_all_pairs(spark, block):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    points = [(centres[i % 12] + rng.normal(size=8) * 0.15).tolist() for i in range(150)]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8]
    rows = [(i, p, i % 2 if i % 11 else None) for i, p in enumerate(points + odd)]
    found = {r.vec_id: r for r in vector_links.vector_links(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), block=block).collect()}
    unit = np.array(points) / np.linalg.norm(points, axis=1, keepdims=True)
    labels = np.array([-1 - i if r[2] is None else r[2] for i, r in enumerate(rows[:150])])
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    root = np.arange(150)
    for _ in range(150):
        root = np.minimum(root, np.where(near, root, 999).min(axis=1, initial=999))
    assert [found[i].n_links for i in range(150)] == [int(n.sum()) - 1 for n in near]
    assert [found[i].component_id for i in range(150)] == root.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(150, 154))


def test_conversations_read_back_exactly(spark):
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<|end|>\\<\\|x|>"), (2, 0, "assistant", None), (2, 1, None, "a")]
    rows = {r.conv_id: r for r in chat_trees.conversation_digests(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert rows[1].turns_sha256 == sha("".join(f"{r}\n{t}\n" for _, _, r, t in turns[:2]))
    assert (rows[1].loss_sha256, rows[1].n_turns) == (sha(turns[1][3]), 2) and rows[2].loss_chars == 0


def test_best_path_of_a_reply_tree(spark):
    tree = [(1, 1, None, 0.0), (1, 2, 1, 1.0), (1, 3, 1, 5.0), (1, 4, 2, 2.0), (1, 5, 3, 4.0), (1, 8, 9, 9.0), (1, 9, 8, 9.0)]
    messages = spark.createDataFrame(tree, "conv_id long, message_id long, parent_id long, score double")
    path = chat_trees.best_paths(messages).orderBy("depth").collect()
    assert [r.message_id for r in path] == [1, 3, 5]


def test_branches_of_a_long_thread_are_formatted_whole(spark):
    """Made-up messages: a thread of 21, and a reply to its third message that ranks lower."""
    thread = [(7, i, i - 1 if i > 1 else None, ("user", "assistant")[i % 2], f"t{i}", 1.0) for i in range(1, 22)]
    messages = spark.createDataFrame([*thread, (7, 30, 3, "assistant", "other", -9.0)],
                                     "conv_id long, message_id long, parent_id long, role string, text string, score double")
    found = chat_trees.formatted_paths(messages, most=2).orderBy("path").collect()
    paths = [thread, [*thread[:3], (7, 30, 3, "assistant", "other", -9.0)]]
    assert [r.formatted for r in found] == ["".join(f"<|{m[3]}|>{m[4]}<|end|>" for m in path) for path in paths]
    for row, path in zip(found, paths):
        learnt = [row.formatted[s.start - 1:s.start - 1 + s.length] for s in row.loss_spans]
        assert learnt == [m[4] for m in path if m[3] == "assistant"]


def test_page_text_drops_marked_and_shared_lines(spark):
    article = "<nav>Menu</nav><article><h1>T &amp; t</h1><p>a <b>b</b><br>c<p>d<div class='x-comments'><p>no</div></article><footer>f"
    plain = "<div>Site line</div><p>{}</p><div>More below</div>"
    rows = [(1, "http://h/a/1", article), (2, "http://p/a/1", plain.format("one")), (3, "http://p/a/2", plain.format("two")),
            (4, None, None), (5, "http://p/b", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    found = {r.page_id: r.text for r in page_text.page_texts(pages).collect()}
    assert found[1] == "T & t\na b c\nd" and found[4] == found[5] == ""
    assert page_text.shared_lines(list("xabcy"), list("abzc")) == {1, 2, 3}
    lines = page_text.page_lines
    assert page_text.main_text(lines(rows[1][2]), lines(rows[2][2])) == "one"


def test_class_words_do_not_remove_the_text_of_an_article():
    def text(source):
        return page_text.main_text(page_text.page_lines(source), None)

    for name in ("content has-sidebar", "post comments-open", "post category-social tag-search", "related"):
        assert text(f'<div class="{name}"><article class="{name}"><p>a</p></article></div>') == "a"
    assert text('<div class="content has-sidebar"><p>a</p></div>') == "a"
    for name in ("sidebar-left", "x-comments", "related-posts", "ad", "main-nav", "comment-list"):
        assert text(f'<p>a</p><div class="{name}"><p>b</p></div>') == "a"


def test_repeated_pages_keep_their_text(spark):
    page = "<div>Site line</div><p>{}</p><div>More below</div>"
    one, two = "one long line of text " * 20, "two"
    rows = [(1, "http://p/a/1", page.format(one)), (2, "http://p/a/1?x", page.format(one)), (3, "http://p/a/2", page.format(two)),
            (4, "http://q/a", page.format(one)), (5, "http://q/a", page.format(one))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    found = {r.page_id: r.text for r in page_text.page_texts(pages).collect()}
    whole = f"Site line\n{one.strip()}\nMore below"
    assert found == {1: one.strip(), 2: one.strip(), 3: two, 4: whole, 5: whole}


def test_packed_pages_hold_their_text_lines_only():
    source = "<nav>Menu</nav><style>p {}</style><article><p class='lead'>1 &lt; 2</p>\n<p>\u00e9 b</p></article><p>After</p>"
    content = page_text.packed(page_text.page_lines(source * 50))
    assert page_text.unpacked(content) == [line for line in page_text.page_lines(source * 50) if not line.aside]
    assert len(content) < len(source) * 5
    assert page_text.unpacked(page_text.packed([])) == []


def test_page_text_does_not_depend_on_partitions(spark):
    """Made-up pages: runs of copies that reach over several partitions, a small host and pages without a host."""
    page = "<div>Site line</div><p>{}</p><div>More below</div>"
    contents = [f"text {i // 4 if 12 <= i < 40 else i} " * 30 for i in range(60)]
    rows = [(i, f"http://h/a/{i:03}", page.format(t)) for i, t in enumerate(contents)]
    rows += [(100 + i, f"http://small{i // 2}/a", page.format(f"{i} " * 30)) for i in range(5)] + [(200, None, page.format("x")), (201, "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    names = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")
    before, found = [spark.conf.get(n, "true") for n in names], []
    try:
        for partitions in ("1", "7", "60"):
            for name, value in zip(names, (partitions, "false")):
                spark.conf.set(name, value)
            found.append({r.page_id: r.text for r in page_text.page_texts(pages).collect()})
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)
    assert found[0] == found[1] == found[2] and len(found[0]) == len(rows)
    assert all(found[0][i] == t.strip() for i, t in enumerate(contents))
    assert found[0][100] == ("0 " * 30).strip() and found[0][104].startswith("Site line\n4 ") and found[0][201] == ""


def test_page_text_outside_of_article_elements():
    page = "<h1>Title {0}</h1><div><p>Body {0}</p></div><article><h2>Teaser</h2><p>Read on</p></article><div>Site line</div>"
    lines = page_text.page_lines
    assert page_text.main_text(lines(page.format(1)), lines(page.format(2))) == "Title 1\nBody 1"
    inside = "<p>Intro {0}</p><article><p>Same opening</p><p>Text {0}</p></article><p>Site line</p>"
    assert page_text.main_text(lines(inside.format(1)), lines(inside.format(2))) == "Intro 1\nSame opening\nText 1"


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    assert source_mix.mixture(empty).count() == 0
    assert repeated_passages.removal_digests(empty).count() == 0
    assert minhash_forest.near_duplicate_groups(empty).count() == 0
    assert language.language_predictions(empty).count() == 0
    assert page_text.page_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("source, text", [
    ("<p>one</p><svg/><p>two</p>", "one\ntwo"),
    ("<p>one</p><object data='x'><p>two</p>", "one\ntwo"),
    ("<p>one</p><svg><text>no</text></svg><p>two</p><script/>var x;", "one\ntwo"),
    *[(f"<div class='{name}'>aside</div><p>text</p>", "text") for name in
      ("site-header", "page-header", "post-comments", "post-navigation", "post-share", "post-footer", "commentlist")],
    *[(f"<div class='{name}'>kept</div><p>text</p>", "kept\ntext") for name in ("post", "post-title", "post-123", "card-header", "tag-search")]])
def test_marked_parts_of_a_page(source, text):
    assert "\n".join(line.text for line in page_text.page_lines(source) if not line.aside) == text


def test_many_documents_meet_their_targets_closely(spark):
    rows = [(i, "w " * (1 + i * i % 97), f"s{i % 3}") for i in range(600)]
    found = source_mix.mixture(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source in range(3):
        own = [r for r in found if r.doc_id % 3 == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 3


def test_the_mix_reports_the_copies_it_returns(spark, texts):
    rows = [(i, t, f"s{i % 2}", i) for i, t in enumerate(texts * 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, _bin int")
    copies = Counter((r.doc_id, r._bin) for r in source_mix.repeated_documents(documents).collect())
    for row in source_mix.mixture(documents).collect():
        assert row.taken == row.size * copies[row.doc_id, row.doc_id] <= 3 * row.size


def test_the_corpus_keeps_one_copy_of_a_passage_of_over_fifty_words(spark):
    import corpus_pipeline

    rng = random.Random(11)
    shared = prose(rng, 55, "abcdefgh")
    rows = [(i, f"{prose(rng, 90)} {shared} {prose(rng, 90)}" if i < 3 else prose(rng, 200)) for i in range(6)]
    assert 250 < len(shared) < 400
    left = corpus_pipeline.repeated_text(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert [shared in r.text for r in sorted(left)] == [True] + [False] * 5
    assert all(len(r.text) >= len(rows[r.doc_id][1]) - len(shared) - 4 for r in left)
