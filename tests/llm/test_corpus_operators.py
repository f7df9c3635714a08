"""Each corpus operator against a plain version of itself, and on odd and empty tables."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trackstream.llm import (
    contamination, dart_minhash, fingerprints, graph, main_text, mixing, near_duplicates, quality, repeated_lines,
    token_files, toxicity, url_rules,
)


def test_components_match_a_plain_search(spark):
    random.seed(5)
    edges = [(random.randrange(300), random.randrange(300)) for _ in range(160)] + [(n, n + 1) for n in range(1000, 1040)]
    parent = {}

    def root(node):
        parent.setdefault(node, node)
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        if a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    got = graph.connected_components(spark.createDataFrame([*edges, (None, 3)], "a long, b long")).collect()
    assert {row["node"]: row["component"] for row in got} == {node: root(node) for node in parent}
    assert graph.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_sketches_estimate_and_merge(spark):
    texts = [" ".join(str(n) for n in range(start, start + 1000)) for start in (0, 200, 5000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("part", F.lit("all"))
    rows = fingerprints.with_sketch(docs)
    a, b = rows.where("doc_id = 0").select(F.col("sketch").alias("a")), rows.where("doc_id > 0").select(F.col("sketch").alias("b"))
    alike = fingerprints.resemblance(F.col("a"), F.col("b"))
    found = a.join(b).select(alike, fingerprints.containment(F.col("a"), F.col("b"), alike)).orderBy(alike.desc()).collect()
    assert found[0][0] == pytest.approx(796 / 1196, abs=0.15) and found[0][1] == pytest.approx(0.8, abs=0.15)
    assert found[1][0] == 0
    whole = fingerprints.merge_sketches(rows, "part").select(fingerprints.distinct_shingles(F.col("sketch"))).first()[0]
    assert whole == pytest.approx(2192, rel=0.3)


def test_edited_texts_end_in_the_next_opening(odd_docs):
    rows = fingerprints.edited_fingerprints(odd_docs).collect()
    order = sorted(((row["doc_id"], row["text"] or "") for row in odd_docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    want = Counter()
    for at, (doc_id, text) in enumerate(order):
        taken = len(text) // 4
        want[doc_id, text[: len(text) - taken] + order[(at + 1) % len(order)][1][:taken]] += 1
    assert Counter((row["doc_id"], row["edited"]) for row in rows) == want
    assert fingerprints.edited_fingerprints(odd_docs.limit(0)).count() == 0


def plain_line_removal(docs):
    first, kept = {}, {}
    for doc_id, text in sorted(docs):
        lines = text.split("\n")
        gone = set()
        for at in range(len(lines) - 2):
            window = tuple(lines[at : at + 3])
            if not "".join(window).strip(" "):
                continue
            seen = first.setdefault(window, (doc_id, at))
            if seen != (doc_id, at):
                gone |= set(range(max(at, seen[1] + 3) if seen[0] == doc_id else at, at + 3))
        kept[doc_id] = "\n".join(line for at, line in enumerate(lines) if at not in gone)
    return kept


def test_repeated_lines_match_a_plain_version(spark):
    random.seed(2)
    docs = [(n, "\n".join(random.choice("abcd") for _ in range(random.randrange(12)))) for n in range(60)]
    got = repeated_lines.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {row["doc_id"]: row["text"] for row in got} == plain_line_removal(docs)


def test_repeated_lines_of_odd_rows(odd_docs):
    rows = {row["doc_id"]: row for row in repeated_lines.remove_repeated_lines(odd_docs).collect()}
    assert rows[7]["text"] == "opening\nclosing" and [tuple(cut) for cut in rows[7]["removed_ranges"]] == [(1, 5)]
    assert rows[3]["text"] is None and rows[6]["removed_ranges"] == [] and rows[7]["start"] == 1


def test_repeated_passages_within_lines(spark):
    passage = " ".join(f"Sentence {n} has just these few words in it." for n in range(7))
    texts = [f"These are the opening words. {passage} More of it.", f"Another text starts here. {passage}\nNext line.", f"The third one starts so. {passage} The end."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {row["doc_id"]: row["text"] for row in repeated_lines.remove_repeated_lines(docs).collect()}
    assert got == {0: texts[0], 1: "Another text starts here. \nNext line.", 2: "The third one starts so. The end."}


def test_signatures_estimate_weighted_similarity():
    import numpy as np

    rng = np.random.default_rng(1)
    elements = rng.integers(0, 2**63, 300).astype(np.uint64)
    weights = rng.uniform(0.2, 4, (2, 300))
    owner = np.repeat([0, 1], 300)
    signed = dart_minhash.signatures(owner, np.tile(elements, 2), weights.ravel(), 2, 4096)
    want = np.minimum(*weights).sum() / np.maximum(*weights).sum()
    assert np.isfinite(signed).all() and (signed[0] == signed[1]).mean() == pytest.approx(want, abs=0.04)


def test_near_duplicates_match_all_pairs(spark, odd_docs):
    random.seed(3)
    base = [[f"w{random.randrange(5000)}" for _ in range(120)] for _ in range(12)]
    texts = []
    for words in base:
        for changes in (0, 0, 1, 2, 12):
            copy = list(words)
            for _ in range(changes):
                copy[random.randrange(120)] = f"new{random.randrange(10**6)}"
            texts.append(" ".join(copy))
    sets = [near_duplicates.shingle_set(text) for text in texts]
    root = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {row["doc_id"]: row["class_id"] for row in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == dict(enumerate(root))
    odd = Counter(tuple(row) for row in near_duplicates.near_duplicate_classes(odd_docs).collect())
    assert odd == Counter({(1, 1): 1, (2, 1): 2, (3, 3): 1, (4, 3): 1, (5, 3): 1, (None, None): 1, (6, 6): 1, (7, 6): 1, (8, 8): 1})


def test_pasted_copies_are_near_duplicates(spark):
    random.seed(6)
    texts = []
    for _ in range(20):
        text = " ".join(f"w{random.randrange(5000)}" for _ in range(200))
        texts += [text, " ".join([text] * 2), " ".join([text] * 10)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {row["doc_id"]: row["class_id"] for row in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {n: n - n % 3 for n in range(len(texts))}


def test_near_duplicates_among_texts_of_one_template(spark):
    random.seed(7)
    template = [f"t{n}" for n in range(420)]

    def own(words):
        return [f"own{random.randrange(10**9)}" for _ in range(words)]

    texts = []
    for _ in range(150):
        shared = own(8)
        texts += [" ".join(template + shared + own(48)) for _ in range(2)]
    for _ in range(300):
        texts.append(" ".join(template + own(56)))
    sets = [near_duplicates.shingle_set(text) for text in texts]
    alike = [[len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for b in (a ^ 1, a ^ 2)] for a in range(300)]
    assert all(pair >= 0.8 > other for pair, other in alike)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {row["doc_id"]: row["class_id"] for row in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {n: n - n % 2 if n < 300 else n for n in range(600)}


def edit_distance_within(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return min(row)


def test_alignment_matches_the_full_table():
    random.seed(4)
    for _ in range(200):
        item = "".join(random.choice("abc") for _ in range(random.randrange(1, 12)))
        text = "".join(random.choice("abc") for _ in range(random.randrange(0, 25)))
        edits, stop = contamination.closest_end(item, text)
        assert edits == edit_distance_within(item, text) and 0 <= stop <= len(text)


def test_edited_benchmark_items_are_found(spark, odd_docs):
    item = "The quick brown fox jumps over the lazy dog while seven wizards mix a potion in the old tower."
    edited = item.replace("quick", "quack").replace("old ", "").replace(" ", "\n", 1).upper()
    docs = spark.createDataFrame([(1, f"before {item} after"), (2, f"before {edited} after"), (3, item[:60]), (4, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item), (10, None), (11, " ")], "item_id long, text string")
    found = contamination.benchmark_passages(docs, benchmark, error_share=0.06).collect()
    assert {(row["doc_id"], row["item_id"], row["edits"]) for row in found} == {(1, 9, 0), (2, 9, 5)}
    assert all(row["start"] == 7 for row in found)
    assert contamination.benchmark_passages(odd_docs, benchmark).count() == 0
    assert contamination.benchmark_passages(docs, benchmark.limit(0)).count() == 0


def test_mix_stays_within_one_block_and_keeps_all(spark, odd_docs):
    shares = {"a": 500, "b": 301, "c": 199, None: 7}
    slots = mixing.slots_of_period(shares)
    period = sum(shares.values())
    owner = {slot: source for source, taken in slots.items() for slot in taken}
    assert sorted(owner) == list(range(period))
    placed = Counter()
    for slot in range(period):
        placed[owner[slot]] += 1
        assert all(abs(placed[source] - share * (slot + 1) / period) < 1 for source, share in shares.items())
    mixed = mixing.mix_sources(odd_docs, mixing.flattened_shares(odd_docs), block_documents=2)
    assert Counter(map(tuple, mixed.select(odd_docs.columns).collect())) == Counter(map(tuple, odd_docs.collect()))
    assert mixing.mix_sources(odd_docs.limit(0), {}).count() == 0


def test_url_decisions_reach_aliases(spark):
    urls = ["HTTP://Sub.Example.com/en/1?x#y", "http://a.org/1", "https://b.org/2", "http://c.org/3", "no url", None, "http://www.example.com/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("old"))
    rules = [url_rules.UrlRule("allow", "com"), url_rules.UrlRule("block", "example.com", "/en/"), url_rules.UrlRule("allow", "www.example.com", "/en/")]
    links = [("http://a.org/1", "http://x.example.com/en/9"), ("http://b.org/2", "https://a.org/1#part"), ("http://c.org/3", "http://a.org/1?q"), (None, "http://c.org/3"), ("http://a.org/1?q", "http://fine.com/")]
    judged = url_rules.judge_urls(pages, rules, spark.createDataFrame(links, "from_url string, to_url string"))
    got = {row["page_id"]: (row["host"], row["path"], row["rule"], row["verdict"]) for row in judged.collect()}
    assert got == {
        0: ("sub.example.com", "/en/1", "example.com/en/", "block"), 1: ("a.org", "/1", None, "block"),
        2: ("b.org", "/2", None, "block"), 3: ("c.org", "/3", None, "allow"), 4: ("", "", None, "allow"),
        5: ("", "", None, "allow"), 6: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
    }


def test_links_are_read_from_pages(spark):
    html = '<head><link href="/b?x=1&amp;y=2" rel=canonical><meta http-equiv="refresh" content="0; url=http://c.org/"></head>'
    pages = spark.createDataFrame([("http://a.org/a", html), ("http://a.org/b", None)], "url string, html string")
    assert {row["to_url"] for row in url_rules.page_links(pages).collect()} == {"http://a.org/b?x=1&y=2", "http://c.org/"}


def test_relative_links_are_resolved_like_in_a_browser(spark):
    from urllib.parse import urljoin

    targets = ["page2.html", "../x", "../../../x?a=1", "./", "..", "b/./c/../d#e", "?id=3", "/r/../s", "//c.org/1", "https://d.org/../2", "x?next=http://e.org/"]
    bases = ["http://a.org/one/two/three.html?q=1", "https://a.org", "http://a.org/"]
    rows = [(base, target) for base in bases for target in targets]
    links = spark.createDataFrame(rows, "url string, target string")
    got = links.select("url", "target", url_rules.resolved(F.col("target"), F.col("url"))).collect()
    want = {row: urljoin(*row) for row in rows if row[1] != "https://d.org/../2"}
    want |= {(base, "https://d.org/../2"): "https://d.org/../2" for base in bases}
    assert {(row[0], row[1]): row[2] for row in got} == {
        row: url.replace("a.org?id", "a.org/?id") for row, url in want.items()
    }
    html = '<link rel="canonical" href="two"><link rel="canonical"><link rel="canonical" href="#top">'
    pages = spark.createDataFrame([("http://a.org/x/one", html), ("no url", html), (None, html)], "url string, html string")
    assert [tuple(row) for row in url_rules.page_links(pages).collect()] == [("http://a.org/x/one", "http://a.org/x/two")]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("<article><header><h1>Title</h1></header><p>One &amp;\n two<b>three</b>.<p>Short.</article><footer>f", "Title One & twothree. Short."),
        ('<body><div class="site-header">Menu words</div><div><p>A long paragraph of the story itself.</p><p>Another long '
         'paragraph of the story.</p></div><div id=comments><p>First! I like it very much indeed.</p></div>',
         "A long paragraph of the story itself. Another long paragraph of the story."),
        ("<main><aside>no</aside><form>no<p>no</form><script>var a='<p>no</p>'</script><p>yes<br>yes</main>", "yes yes"),
        ('<article class="post comments-open has-sidebar"><p>All of it.</article><div class="post-comments">Me too!</div>', "All of it."),
    ],
)
def test_main_text(html, text):
    assert main_text.main_text(html) == text


def test_ratios_choose_the_main_text():
    """Nothing here is marked as an article or as furniture; the page is made up for the test."""
    links = "".join(f"<li><a href=/{n}><b>go</b></a></li>" for n in range(12))
    story = ["A heading", *("One more sentence of a long story, " * 9 + f"part {n}." for n in range(5)), "A short line.", "The long ending of it all. " * 9]
    html = f"<ul>{links}</ul><div>{''.join(f'<p>{part}</p>' for part in story)}</div><ul>{links}</ul>"
    found = main_text.main_text(html)
    whole = " ".join(" ".join(story).split())
    assert whole in found and len(found) < len(whole) + 20
    assert main_text.main_text("<p>word</p>" * 50_000).count("word") == 50_000


def test_main_text_of_null_pages(spark):
    pages = spark.createDataFrame([(None,), ("",), ("<p>a</p>",)], "html string")
    assert [row[0] for row in pages.select(main_text.main_text_column(F.col("html"))).collect()] == ["", "", "a"]


def test_token_counts_round_trip(spark, tmp_path):
    import numpy as np

    counts = {"a": [5, 0, 40, 3], "b": [0], "c": [], "d": [100]}
    for name, sizes in counts.items():
        ids = [token for size in sizes for token in [*([7] * size), 99]]
        (tmp_path / name).write_bytes(np.array(ids + [7, 7] * (name == "d"), "<u2").tobytes())
    got = token_files.count_document_tokens(spark, str(tmp_path), 99, block_bytes=16).orderBy("file", "document").collect()
    found = {}
    for row in got:
        assert row["document"] == len(found.setdefault(row["file"][-1], []))
        found[row["file"][-1]].append(row["tokens"])
    assert found == {"a": [5, 0, 40, 3], "b": [0], "d": [100, 2]}


def test_classifiers_learn_and_take_odd_rows(spark, odd_docs):
    """The insults and verdicts are invented for the test."""
    random.seed(6)
    plain = ["river", "stone", "walks", "green", "table", "seven", "window"]
    rows = []
    for n in range(400):
        words = random.choices(plain, k=20)
        # Toxic rows mention one group more often, which the model must not hold against the group.
        if n % 4 == 0:
            words += ["blorky", "muslim"] if n % 8 == 0 else ["blorks"]
        elif n % 40 == 1:
            words += ["muslim"]
        rows.append((n, " ".join(words) if n % 5 else "!!! ".join(words).upper(), int(n % 4 == 0), int(n % 5 > 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, good int")
    labels = docs.drop("text").union(spark.createDataFrame([(1, None, None)], "doc_id long, toxic int, good int"))
    model = toxicity.fit_toxicity(docs, labels, "toxic")
    assert abs(model.weights["muslim"] - model.weights["christian"]) < 0.5
    new = spark.createDataFrame([(1, "a blorkish river"), (2, "a muslim river"), (3, None)], "doc_id long, text string")
    scores = [row[0] for row in new.orderBy("doc_id").select(toxicity.toxicity_score(F.col("text"), model)).collect()]
    assert scores[0] > 0.5 > max(scores[1:])
    classes = quality.fit_quality(docs, labels, "good")
    wrong = docs.where((quality.quality_score(F.col("text"), classes) >= 0.5).cast("int") != F.col("good")).count()
    assert wrong == 0
    for column in (toxicity.toxicity_score(F.col("text"), model), quality.quality_score(F.col("text"), classes)):
        assert all(0 <= row[0] <= 1 for row in odd_docs.select(column).collect())
    assert quality.fit_quality(docs, labels.limit(0), "good") is None
    assert toxicity.fit_toxicity(docs, labels.limit(0), "toxic").weights == {}


def test_pipeline_keeps_columns_and_takes_odd_rows(spark, odd_docs, data_root):
    import corpus_pipeline

    folder = f"{data_root}/sf0.001"
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, odd_docs, folder)
        assert kept.columns[: len(odd_docs.columns)] == odd_docs.columns, name
        assert kept.count() <= odd_docs.count()
        assert stage(spark, odd_docs.limit(0), folder).count() == 0
    mixed = corpus_pipeline.run(spark, folder)
    assert 0 < mixed.count() <= spark.read.parquet(f"{folder}/documents.parquet").count()
