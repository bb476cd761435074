import re
from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import bag, documents, edge_case_rows, generate_text, rank
from tickloom.llm import exact_dedup
from tickloom.llm.exact_dedup import TRIE_BYTES, drop_exact_copies, mark_exact_copies
from tickloom.llm.trie import PatriciaTrie


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return Counter(
        (
            doc_id,
            min(ids, key=rank),
            len(ids),
            index == 0,
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for index, doc_id in enumerate(sorted(ids, key=rank))
    )


@given(
    st.lists(st.text("ab\x00", min_size=1, max_size=6).map(str.encode)), st.booleans()
)
def test_trie_behaves_like_dict_with_or_without_spilling(keys, should_spill):
    trie = PatriciaTrie(list)
    spilled_counts = Counter()
    for key in keys:
        trie.insert(key).append(key)
        for spilled_key, values in trie.spill(keep=key[0]) if should_spill else ():
            assert spilled_key[0] != key[0] and set(values) == {spilled_key}
            spilled_counts.update(values)
    remaining = list(trie.spill())
    assert len(remaining) == len(dict(remaining)) and trie.size == 0
    assert spilled_counts + Counter(
        {key: len(values) for key, values in remaining}
    ) == Counter(keys)


@pytest.mark.parametrize("trie_bytes", [TRIE_BYTES, 1])
def test_duplicate_groups_match_brute_force(spark, trie_bytes):
    rows = edge_case_rows() + [(100 + n, generate_text(n % 300, 5)) for n in range(900)]
    rows += [(50, " edge"), (51, "edge"), (52, "\n\tedge"), (53, "edge "), (54, "Edge")]
    marked_df = mark_exact_copies(documents(spark, rows), trie_bytes)
    assert bag(marked_df.drop("text")) == brute_force(rows)


def test_deduplicates_identical_rows(spark):
    docs = documents(
        spark, [(2, "a b"), (2, "a b"), (3, "a  b"), (None, "c"), (None, "c")]
    )
    assert bag(drop_exact_copies(docs)) == Counter([(2, "a b"), (None, "c")])


def test_map_side_combine_emits_hot_key_once():
    rows = [
        {"subtree": 0, "text": b"hot", "id": n, "size": 1, "salts": [n % 7]}
        for n in range(500)
    ]
    (merged,) = exact_dedup._merge_duplicates(
        iter([pa.RecordBatch.from_pylist(rows)]), TRIE_BYTES
    )
    assert (merged["keep_id"], merged["group_size"], merged["salts"]) == (
        [0],
        [500],
        [[*range(7)]],
    )
