"""Text operators against brute force, on small made-up rows with nulls, repeats and odd texts."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from offerweave.llm import (
    decontamination,
    lattice_scoring,
    line_dedup,
    near_copies,
    packing,
    quality_rules,
    sharding,
    site_text,
    toxicity,
    web_archive,
)

WORD = re.compile("[^\x20\x09-\x0d]+")
DOCS = "doc_id long, text string, size string"  # the last column clashes with a result


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ba", "ko", "mi", "tu", "ré", "zan"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    long = prose(1, 6_000)
    base = prose(2, 120).split()
    near = [*base[:60], "changed", *base[61:]]
    return [None, "", " \n\t ", "one", "One two", prose(3, 50), prose(3, 50), long, " ".join(base), " ".join(near),
            "Shared line of text\nown " + prose(4, 30), " shared LINE of text \nother " + prose(5, 30) + "\nShared line of text",
            "x" * 3_000, "a b c d e f g h " * 5]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_repeated_lines_stay_in_first_document(docs, no_docs, texts):
    kept = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    holders = Counter(k for t in texts for k in {line.strip().lower() for line in (t or "").split("\n")} if len(k) >= 10)
    seen: set[str] = set()
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        out = [x for x in lines if holders[x.strip().lower()] < 2 or x.strip().lower() not in seen]
        seen |= {x.strip().lower() for x in lines}
        assert kept[i] == (None if text is None else "\n".join(out))
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0


def test_repeated_line_across_partitions(spark):
    rows = spark.range(2_000).select(F.col("id").alias("doc_id"), F.lit("the same long line").alias("text"))
    dropped = line_dedup.drop_repeated_lines(rows).filter("n_dropped = 0").collect()
    assert [r.doc_id for r in dropped] == [0]


def test_shards_balance_and_number_their_rows(docs, no_docs, spark, tmp_path):
    many = docs.unionByName(spark.range(100, 3_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), F.col("id").cast("int") % 90).alias("text"), F.lit("z").alias("size")))
    placed = sharding.with_slots(many)
    sizes = sharding.slot_sizes(placed)
    first = sharding.slot_map(sizes, 4)
    rows = sharding.assign_shards(placed, sizes, first).collect()
    loads, slots = Counter(), {}
    for r in rows:
        loads[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
        assert r["size"] == len((r.text or "").encode()) + 1 and r.text_crc32 == zlib.crc32((r.text or "").encode())
    assert len(rows) == many.count() and max(loads.values()) < 1.01 * min(loads.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    before = {r.virtual_slot: r.shard for r in first.collect()}
    grown = sharding.slot_map(sizes, 5, first).collect()
    assert {r.version for r in grown} == {2} and {r.shard for r in grown} == set(range(5))
    held = {r.virtual_slot: r.slot_bytes for r in sizes.collect()}
    assert sum(held[r.virtual_slot] for r in grown if before[r.virtual_slot] != r.shard) < 0.25 * sum(held.values())
    empty = sharding.slot_map(sharding.slot_sizes(sharding.with_slots(no_docs)), 4)
    assert empty.count() == sharding.SLOTS
    # Rows that come later find a slot in any stored version of the map.
    for version, mapped in enumerate((empty, sharding.slot_map(sizes, 5, empty)), 1):
        sharding.store_map(mapped, f"{tmp_path}/map")
        found = sharding.stored_map(spark, f"{tmp_path}/map")
        assert found.first().version == version and sharding.assign_shards(placed, sizes, found).count() == many.count()
    assert sharding.stored_map(spark, f"{tmp_path}/map", 1).first().version == 1


def test_text_statistics(docs, texts):
    for r in quality_rules.text_statistics(docs).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))


def test_decision_list_separates_held_out_rows(spark):
    rows = spark.range(900).select(
        F.col("id").alias("doc_id"), (F.col("id") % 3 > 0).cast("int").alias("quality"),
        F.when(F.col("id") % 3 == 0, F.repeat(F.concat(F.lit("w!! "), F.col("id").cast("string")), 30))
        .otherwise(F.repeat(F.concat(F.lit("some word "), F.col("id").cast("string")), 30)).alias("text"))
    found = quality_rules.text_statistics(rows)
    rules = quality_rules.learn_rules(found.filter("doc_id < 600"))
    judged = found.filter("doc_id >= 600").withColumn("kept", quality_rules.verdict(rules))
    assert rules and judged.filter(F.col("kept") != (F.col("quality") == 1)).count() == 0
    assert quality_rules.learn_rules(found.filter("quality = 1")) == []


def test_packing_holds_every_token_once(docs, no_docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as ranks:
        ranks = ranks.read()
    pieces = packing.stored(packing.token_pieces(docs, ranks, window=256), "test_pieces")
    packed = packing.pack(pieces, window=256).toPandas()
    for _, own in packed.sort_values("start").groupby("doc_id"):
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() == own["doc_tokens"].iloc[0]
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 256
    empty = packing.stored(packing.token_pieces(no_docs, ranks), "test_none")
    assert packing.pack(empty).count() == 0


def test_packed_ids_match_the_tokenizer_file(spark):
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made-up texts with the tokenizer's own end mark.
    texts = ["one <|endoftext|> two<|endoftext|><|endoftext|>\n", "<|endoftext|>", "<|endoftext |>  x", prose(4, 30)]
    for r in packing.packed_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        ids = [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, packing.END_ID]
        assert (r.doc_tokens, r.ids_crc32) == (len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))


@pytest.mark.parametrize("similarity", [80, 90])
def test_near_copy_groups_match_all_pairs(spark, no_docs, similarity):
    rng, rows = random.Random(7), []
    shared = prose(5, 80)
    for own in range(60):  # one passage in all, with more and more words of their own
        rows.append(shared + " " + " ".join(f"own{own // 3}x{i}" for i in range(own % 30)))
    for base in range(12):
        words = prose(base + 50, rng.choice([3, 12, 60, 200])).split()
        for _ in range(6):
            copy = [w if rng.random() > 0.02 else "edit" + str(rng.random()) for w in words]
            rows.append(" ".join(copy))
    rows += [None, "", "one", "ONE", "one two"]
    sets = [{tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if (w := (t or "").lower().split()) else set() for t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= similarity * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_copies.near_copy_groups(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), similarity, 3)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == {
        i: (len(sets[i]), group[i]) for i in range(len(rows))}
    assert near_copies.near_copy_groups(no_docs).count() == 0


def test_each_document_is_compared_with_one_pivot(spark, monkeypatch):
    """A large group of made-up texts that share much, of which only every other pair of neighbours is linked."""
    rng, rows, base = random.Random(3), [], prose(11, 150).split()
    for i in range(150):
        words = [f"new{i}x{k}" if rng.random() < 0.05 else w for k, w in enumerate(base)]
        rows += [" ".join(words), " ".join(words[:-1])]
    compared, distances = [], near_copies._distances
    monkeypatch.setattr(near_copies, "_distances", lambda sets: compared.append(found := distances(sets)) or found)
    groups = near_copies.near_copy_groups(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), 90, 3)
    assert {r.doc_id: r.component_id for r in groups.collect()} == {i: i - i % 2 for i in range(len(rows))}
    assert 0 < sum(found.count() for found in compared) <= len(rows)


def test_long_near_copies_meet_in_few_buckets():
    """Texts of thousands of shingles that are just alike enough, all made up."""
    rng = np.random.default_rng(1)
    for size, similarity in [(700, 0.8), (5000, 0.8), (5000, 0.9), (20000, 0.9)]:
        differ = int((1 - similarity) / (1 + similarity) * size)
        for _ in range(20):
            made = np.unique(rng.integers(0, 1 << 63, size + differ, np.uint64))
            rng.shuffle(made)
            a, b = (near_copies.signatures(np.sort(s), similarity, 0) for s in (made[:size], made[differ:]))
            assert len(np.intersect1d(a, b)) and max(len(a), len(b)) <= 150


def test_words_are_hashed_by_their_text_alone():
    text = "a b\x0bab  ba \u00e9\x85\u00e9 a\tab\nb\x00 \x00"
    hashes = near_copies._word_hashes(text).tolist()
    words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
    assert len(hashes) == len(words) and len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_likely_ids_keep_all_and_drop_most(spark):
    found = near_copies._likely_in(spark.range(50_000).withColumnRenamed("id", "doc_id"), spark.range(0, 50_000, 7).withColumnRenamed("id", "doc_id"))
    ids = {r.doc_id for r in found.collect()}
    assert ids >= set(range(0, 50_000, 7)) and len(ids) < 7200


def test_benchmark_items_are_found_whole(spark):
    items = [(i, prose(i + 200, 25) + "?\n" + prose(i + 300, 6)) for i in range(40)] + [(None, "x y"), (99, None), (98, "word")]
    texts = [prose(i, 300) + " " + items[i][1].upper() + " " + prose(i + 1, 90 * i) for i in range(10)] + [None, "", prose(9, 400)]
    # A question without its answer is no leak.
    texts.append(prose(8, 100) + " " + items[20][1].split("\n")[0])
    found = decontamination.contaminated(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"), block_items=20)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(10)]


def test_scores_are_probabilities(spark, docs, no_docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    lattice = lattice_scoring.Lattice(lattice_scoring.piece_weights(model))

    def ways(text: str) -> float:  # over all segmentations, one by one
        if not text:
            return 1.0
        return sum(lattice.chances[text[:i]] * ways(text[i:]) for i in range(1, len(text) + 1) if text[:i] in lattice.chances)

    for word in ("the", "then", "thermos"):
        assert abs(lattice.log_probability(word) - math.log(ways("▁" + word))) < 1e-9
    rows = docs.withColumn("train", F.col("doc_id") != 8).withColumn("kind", F.lit(None).cast("string"))
    scored = {r.doc_id: r for r in lattice_scoring.score_texts(rows, model).collect()}
    assert len(scored) == docs.count() and all(r.score < 0 and r.base_score < 0 for r in scored.values())
    assert scored[0].n_tokens == 1 and scored[4].n_tokens == 3 and scored[8].n_known < scored[8].n_tokens + 1
    assert lattice_scoring.score_texts(rows.filter("false"), model).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def scores(spark, model: bytes, rows: list[tuple], **options) -> dict[int, float]:
    """Scores by id of ``(text, train, kind)`` rows."""
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, train boolean, kind string")
    return {r.doc_id: r.score for r in lattice_scoring.score_texts(table, model, **options).collect()}


def test_all_training_words_and_no_others_shape_the_pieces(spark, vocabulary):
    twice = prose(1, 300)
    rows = [(f"{twice} {twice}", True, "a"), (prose(2, 100), False, "a")]
    # No word is frequent, and none is seen only once.
    rare, common = scores(spark, vocabulary, rows, head_share=1.0), scores(spark, vocabulary, rows)
    assert rare[1] > 1.25 * common[1]  # one pass instead of five; unfitted pieces give 1.8 times the score
    more = scores(spark, vocabulary, [*rows, ("other " * 9_000, False, "a")], head_share=0.002)
    assert abs(more[1] - scores(spark, vocabulary, rows, head_share=0.002)[1]) < 1e-6


def test_words_and_texts_of_other_kinds_count(spark, vocabulary):
    rows = [(prose(5, 100), True, "a"), (prose(6, 100), True, "a"), (prose(7, 100), True, "b"), (prose(8, 50), False, "b")]
    few, all_kinds = scores(spark, vocabulary, rows, max_kinds=1), scores(spark, vocabulary, rows, max_kinds=2)
    assert all(abs(few[i] - all_kinds[i]) < 1e-6 for i in few)
    # A word of likely pieces stays likely in one language after another has used it once.
    usual = " ".join(sorted(set(prose(3, 9_000).split()) - {"bako"}))
    text = (prose(3, 60) + " bako" * 20, False, "b")
    unseen, seen = (scores(spark, vocabulary, [(usual, True, "b"), (word, True, "a"), text])[2] for word in ("therefore", "bako"))
    assert seen > unseen - 1


def test_toxicity_finds_misspelled_and_leaves_quoted(spark, no_docs):
    lexicon = toxicity.Lexicon(["blorgface", "snarl"])
    # Made-up insults.
    assert lexicon.hits("you blorgface")[:3] == (1, 0, 0)
    assert lexicon.hits("you blorgfce and blorrgface, blotgface!")[:3] == (0, 3, 0)
    assert lexicon.hits('they said "blorgface" to me')[:3] == (0, 0, 1)
    assert lexicon.hits("a plain word")[:3] == lexicon.hits(None)[:3] == (0, 0, 0)
    rows = [(i, prose(i, 40) + (" blorgface " + prose(i + 1, 9) if i % 4 == 0 else "")) for i in range(400)] + [(400, None), (401, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (301, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.fit(docs, labels).score(docs).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0 and i < 400) for i in scores)
    assert toxicity.fit(docs, labels.filter("false")).score(no_docs).count() == 0


def test_archives_round_trip(spark):
    # Made-up pages.
    pages = [(5, "http://b.test/x?q=1", "<p>é</p>"), (3, "http://www.a.test/", "<p>é</p>"), (4, None, None), (6, "bad url", ""),
             (7, "http://[broken/", "\r\n\r\nWARC/1.1"), (8, "http://a.test:80x/", "y" * 100_000), (None, "http://c.test/", "z")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = web_archive.run_dir(spark, "test_archive")
    index = web_archive.write_index(web_archive.write_archives(table, f"{folder}/a"), f"{folder}/i")
    read = {r.page_id: r for r in web_archive.read_captures(table, index).collect()}
    assert sorted(read) == [3, 4, 5, 6, 7, 8]
    assert {i: r.refers_to for i, r in read.items() if r.record_type == "revisit"} == {5: 3, 6: 4}
    for page_id, _, html in pages[:-1]:
        payload = (html or "").encode()
        assert read[page_id].payload_bytes == len(payload)
        assert read[page_id].payload is None or bytes(read[page_id].payload) == payload
    assert hashlib.sha1(b"").digest() == base64.b32decode(read[4].payload_digest)
    assert web_archive.read_captures(table.select(F.lit("http://none.test/").alias("url"), "page_id"), index).count() == 0


def test_page_text_without_furniture(spark):
    # Made-up pages; the boxes of the second site are only known by their repetition.
    plain = "<html><head><title>t</title><script>var a='</p>';</script></head><body><nav>menu</nav><article><h1>A &amp; B</h1><p>one<br>t<b>w</b>o<p>three</article><div class='comments'>no</div></body>"
    site = [(i, f"http://s.test/{i}", f"<body><div class=box1>Always here</div><div class=box2><p>{prose(i, 9)}</p></div></body>") for i in range(40)]
    rows = [(100, "http://x.test/", plain), (101, None, None), (102, "x", ""), (103, "http://x.test/2", "no markup &lt;"), *site]
    found = {r.page_id: r.text for r in site_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[100] == "A & B one two three" and found[101] == found[102] == "" and found[103] == "no markup <"
    assert all(found[i] == prose(i, 9) for i in range(40))


def page_texts(spark, pages: list[str], host: str = "s.test") -> list[str]:
    table = spark.createDataFrame([(i, f"http://{host}/{i}", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in site_text.extract_text(table).orderBy("page_id").collect()]


def test_scripts_end_at_their_own_end_tag(spark):
    # Made-up pages.
    script = "<script>for(i=0;i<n;i++)f(i)</script>"
    assert page_texts(spark, [f"<body>{script}<article>story</article>{script}", "<p>a</p><script>i<n"]) == ["story", "a"]


def test_deeply_nested_furniture_is_found(spark):
    deep = "<div>" * 20
    assert page_texts(spark, [f"{deep}<nav>menu</nav><article>story<div class=comments>no</div></article>"]) == ["story"]


def test_copies_of_a_page_keep_their_text(spark):
    assert page_texts(spark, ["<body><div><p>The same story</p></div></body>"] * 40) == ["The same story"] * 40


def test_articles_are_judged_like_the_rest_of_the_page(spark):
    # Made-up pages with a neutral box in the article, and with readers' comments as the only articles.
    boxed = [f"<body class=with-sidebar><article><p>{prose(i, 9)}</p><div class=box1>Always here</div></article></body>" for i in range(40)]
    assert page_texts(spark, boxed) == [prose(i, 9) for i in range(40)]
    story = "<body><div><p>The story</p></div><div class=comments><article>A comment</article></div></body>"
    assert page_texts(spark, [story]) == ["The story"]


def test_hosts_keep_what_only_other_hosts_repeat(spark):
    # Made-up pages: what one site repeats in a place is the story in the same place of others.
    rows = [(i, f"http://a.test/{i}", f"<body><div>Always here</div><p>{prose(i, 9)}</p></body>") for i in range(200)]
    rows += [(i, f"http://b.test/{i}", f"<body><div>{prose(i, 9)}</div></body>") for i in range(200, 240)]
    rows += [(i, f"http://c.test/{i}", f"<body><div>{prose(i, 9)}</div></body>") for i in range(240, 245)]
    found = site_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: prose(i, 9) for i in range(245)}


def test_repeated_headings_stay_with_their_sections(spark):
    # Made-up recipes.
    recipe = "<article><h2>Ingredients</h2><ul><li>{}</ul><h2>Method</h2><p>{}</p></article><div><h3>More</h3><p>of the same</p></div>"
    texts = page_texts(spark, [recipe.format(prose(i, 5), prose(i + 50, 9)) for i in range(40)])
    assert texts == [f"Ingredients {prose(i, 5)} Method {prose(i + 50, 9)}" for i in range(40)]


def test_leaks_are_found_whatever_the_punctuation(spark):
    item = prose(9, 30) + ".\n" + prose(10, 4)
    question, answer = item.split("\n")
    texts = [f'Q: "{question}"? A: "{answer}".', f"{prose(11, 40)} ({question.replace(' ', ', ')}) - {answer}!", question, prose(12, 90)]
    found = decontamination.contaminated(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame([(1, item), (2, None), (3, "?!")], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 1), (1, 1)}


def test_quotation_marks_pair_in_order(spark):
    # Made-up insults.
    lexicon = toxicity.Lexicon(["blorgface", "zug\0"])
    for text, counts in {
        '"Hello" you blorgface, "bye"': (1, 0, 0), 'They wrote "you blorgface" twice': (0, 0, 1), "my term paper: blorgface you": (1, 0, 0),
        "she said: blorgface": (0, 0, 1), 'a " blorgface " b blorgface': (1, 0, 1), "you zug!": (1, 0, 0), "you zugs, zu": (0, 0, 0),
    }.items():
        assert lexicon.hits(text)[:3] == counts, text
    rows = [(("zug " if i % 3 == 0 else "") + prose(i, 20), int(i % 3 == 0)) for i in range(90)]
    assert toxicity.learn_terms(spark.createDataFrame(rows, "text string, toxic int")) == ["zug\0"]


def test_a_million_spaces_are_packed(spark):
    texts = ["a" + " " * 1_000_000 + "b", "\n" * 1_000_000]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = tokenizers.Tokenizer.from_str(file.read())
    pieces = packing.packed_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for i, text in enumerate(texts):
        ids = [*encoder.encode(text, add_special_tokens=False).ids, packing.END_ID]
        for r in (r for r in pieces if r.doc_id == i):
            assert r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(struct.pack(f"<{r.length}I", *ids[r.start:r.start + r.length]))


def test_repeated_rows_score_once(spark):
    docs = spark.createDataFrame([(i, prose(i, 30), i > 2, "a") for i in (1, 2, 3, 4, 5, 1)], "doc_id long, text string, train boolean, kind string")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    found = {r.doc_id: r for r in lattice_scoring.score_texts(docs, model, rounds=1).collect()}
    once = {r.doc_id: r for r in lattice_scoring.score_texts(docs.dropDuplicates(), model, rounds=1).collect()}
    assert len(found) == 5 and all(math.isclose(found[i].score, once[i].score) and found[i][:4] == once[i][:4] for i in once)
