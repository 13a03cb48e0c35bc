"""Small corpora. All texts here are made up for the tests."""

import random

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"

# Covers non-ASCII whitespace, combining marks, letters with special lowercasing rules, and a special token.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "12 345 !?",
    "no break em\u0085next\u001cfile\x00null",
    "Café ΟΔΟΣ İstanbul STRAẞE K 東京 😀👍🏽",
    "It's<|endoftext|>we'LL <|EndOfText|> </w> ½²",
]


def random_words(seed, num_words, vocabulary=5000):
    """Return a list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def line(seed, num_words=12):
    return " ".join(random_words(seed, num_words))


def mutate_words(words, seed, num_edits):
    """Return a copy of ``words`` with ``num_edits`` of them replaced by new random words."""
    rng, words = random.Random(seed), list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.getrandbits(40)}"
    return words


def make_documents(spark, texts, source=lambda doc_id: "host"):
    """Create a DataFrame of documents with IDs starting at 0, in random order across several partitions."""
    rows = [
        (doc_id, text, "en", source(doc_id), text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).coalesce(3)


def collect_by_id(df, *columns, key="doc_id"):
    """Collect the values of ``columns``, sorted by ``key``."""
    rows = sorted(
        df.select(key, *columns).toArrow().to_pylist(), key=lambda row: row[key]
    )
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row[name] for name in columns)
        for row in rows
    ]


def reference_component_ids(num_nodes, edges):
    """Return the smallest node in each node's connected component, for nodes 0 to ``num_nodes`` - 1."""
    parent = list(range(num_nodes))

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return [find_root(node) for node in range(num_nodes)]
