from collections import Counter

from postkin.llm.chunk_dedup import (
    GEAR,
    ContentDefinedChunker,
    remove_duplicate_passages,
    gear_hashes,
    find_duplicate_passages,
)
from tests.llm.corpora import (
    make_corpus,
    collect_docs,
    edge_case_docs,
    random_text,
    make_texts,
)
from tests.support import SMALL_BATCH_SETTINGS, settings


def split_into_chunks(text: str) -> list[bytes]:
    spans = ContentDefinedChunker().chunks(make_texts(text))
    data = text.encode()
    return [data[start:end] for start, end in zip(spans.starts, spans.ends)]


def test_unrolled_gear_hash_matches_rolling_hash():
    data = make_texts(random_text(50, 0)).data
    rolling_hashes = [0]
    for byte in data:
        rolling_hashes.append(((rolling_hashes[-1] << 1) + int(GEAR[byte])) % 2**16)
    assert gear_hashes(data).tolist() == rolling_hashes[1:]


def test_insertion_changes_only_adjacent_chunks():
    text = random_text(2_000, 0)
    chunks = split_into_chunks(text)
    assert (
        b"".join(chunks) == text.encode()
        and max(map(len, chunks)) <= 120
        and len(chunks) > 200
    )
    for offset in (0, 777, 5_000):
        assert (
            len(
                set(chunks)
                - set(split_into_chunks(f"{text[:offset]}inserted{text[offset:]}"))
            )
            <= 4
        )


def test_finds_every_duplicate_chunk_after_first_occurrence(spark):
    docs = [
        (i, " ".join(random_text(15, (i * step) % 23) for step in range(6)), None)
        for i in range(40)
    ]
    chunk_counts, expected = Counter(), set()
    for doc_id, text, _ in docs:
        start = 0
        for chunk in split_into_chunks(text):
            if chunk in chunk_counts:
                expected |= {
                    (doc_id, offset) for offset in range(start, start + len(chunk))
                }
            chunk_counts[chunk] += 1
            start += len(chunk)
    with settings(spark, SMALL_BATCH_SETTINGS):
        actual = find_duplicate_passages(
            make_corpus(spark, docs), min_bytes=1
        ).collect()
    assert {
        (row.key.doc_id, offset)
        for row in actual
        for span in row.spans
        for offset in range(*span)
    } == expected
    assert sum(row.n_shared for row in actual) == sum(
        n * len(chunk) for chunk, n in chunk_counts.items() if n > 1
    )


def test_removes_duplicate_passages_at_any_offset_and_preserves_clean_docs(spark):
    passages = [random_text(55, f"shared {i}") for i in range(40)]
    docs = [
        (i, f"{random_text(20 + i, i)} {passages[i % 40]} {random_text(30, -i)}", None)
        for i in range(1, 121)
    ]
    docs += [
        (
            i,
            f"{random_text(200, i)} a common phrase of a few words {random_text(9, -i)}",
            None,
        )
        for i in range(200, 240)
    ]
    cleaned = {
        doc_id: text
        for doc_id, text, _ in collect_docs(
            remove_duplicate_passages(make_corpus(spark, docs))
        )
    }
    assert [doc_id for doc_id, text, _ in docs if cleaned[doc_id] != text] == list(
        range(41, 121)
    )
    assert all(
        cleaned[i].startswith(random_text(20 + i, i)[:-3]) for i in range(41, 121)
    )
    assert not any("\N{REPLACEMENT CHARACTER}" in text for text in cleaned.values())


def test_removes_entire_passage_with_few_complete_chunks(spark):
    candidates = (
        random_text(40, f"short {i}").encode("ascii", "ignore").decode()[:140]
        for i in range(60)
    )
    passages = [
        text
        for text in candidates
        if len(text) == 140 and len(split_into_chunks(text)) >= 4
    ]
    boundary_free_text = ""
    for char in random_text(100, "without cuts").encode("ascii", "ignore").decode():
        if gear_hashes(make_texts(boundary_free_text + char).data)[-1] >= 2**12:
            boundary_free_text += char
    passages.append(boundary_free_text + random_text(60, "with cuts"))
    originals = [(i, f"<{text}>", None) for i, text in enumerate(passages)]
    duplicates = [(100 + i, f"{i}[{text}]{i}", None) for i, text in enumerate(passages)]
    cleaned = collect_docs(
        remove_duplicate_passages(make_corpus(spark, originals + duplicates))
    )
    assert len(passages) > 10
    assert sorted(cleaned) == [
        *originals,
        *((100 + i, f"{i}[]{i}", None) for i in range(len(passages))),
    ]


def test_handles_edge_case_rows(spark):
    cleaned = collect_docs(
        remove_duplicate_passages(make_corpus(spark, edge_case_docs()))
    )
    changed = Counter(edge_case_docs()) - Counter(cleaned)
    assert len(cleaned) == len(edge_case_docs())
    assert Counter(doc[0] for doc in changed) == {6: 1, 7: 1, None: 2, 2**63 - 1: 1}
    assert {(6, "", "web"), (None, "", "web")} < set(cleaned)
