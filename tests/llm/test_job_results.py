"""The columns that corpus jobs return, worked out again in plain Python over the small and the odd tables."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import pytest

from tessera.llm import jobs
from tessera.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def texts(spark, root):
    return [(r.doc_id, r.text or "") for r in read_table(spark, root, "documents").select("doc_id", "text").collect()]


def test_shards(spark, root, texts):
    found = jobs.document_shards(spark, root).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter(
        (i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts)
    assert {r.law for r in found} == {"bytes"} and {r.grown_shard for r in found} == {None}
    for shard in range(8):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    sizes = Counter()
    for r in found:
        sizes[r.shard] += r.size
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in found)


def test_edited_texts(spark, root, texts):
    if len({i for i, _ in texts}) < len(texts):
        pytest.skip("rows that share an id have no single next document")
    found = {r.doc_id: r for r in jobs.document_fingerprints(spark, root).collect()}
    ordered = sorted(texts)
    assert found.keys() == dict(texts).keys()
    for (i, t), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        cut = len(t) // 4
        edited = t[:len(t) - cut] + after[:cut]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
        assert (found[i].fingerprint == found[i].edited_fingerprint) == (edited == t)
        assert 0 <= found[i].near_next <= 1 and 0 <= found[i].near_edited <= 1


def test_quality_counts(spark, root, texts):
    def counts(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed

    found = jobs.quality_verdicts(spark, root).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found) == Counter(
        (i, *counts(t)) for i, t in texts)
    assert not any(r.kept and r.base_failed for r in found)
