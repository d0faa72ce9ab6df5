"""Naive reference implementations of the operators, written directly from their definitions."""

import re
from base64 import b32encode
from hashlib import sha1
from itertools import combinations

from tokenizers import Tokenizer
from xxhash import xxh64_intdigest


def signed(number):
    return (number + 2**63) % 2**64 - 2**63


def simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    is_set = [
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    ]
    return signed(sum(1 << bit for bit in range(64) if is_set[bit]))


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def find_exact_duplicate_words(rows, length):
    """Return (doc_id, position) for each word of an n-gram that also occurs under a lower id."""
    first_doc_ids, duplicate_positions = {}, set()
    for doc_id, text in sorted(rows):
        words = text.split()
        for start in range(len(words) - length + 1):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + length]), doc_id)
                < doc_id
            ):
                duplicate_positions.update(
                    (doc_id, i) for i in range(start, start + length)
                )
    return duplicate_positions


def find_similar_passages(rows, length=50, shingle_size=5, threshold=0.8):
    """Return (doc_id, start) for each `length`-word passage similar to one under a lower id.

    Passages are compared by the Jaccard similarity of their shingle sets.
    """
    width = length - shingle_size + 1
    inverted_index = {}
    seen = set()
    matches = set()

    def has_near_duplicate(passage):
        # Prefix filtering: a match lacks at most k shingles, so it has one of the k + 1 rarest.
        posting_lists = sorted(
            (inverted_index.get(shingle, ()) for shingle in passage), key=len
        )
        others = (
            set(other_shingles[start : start + width])
            for postings in posting_lists[: int(len(passage) * (1 - threshold) + 1.001)]
            for other_shingles, i in postings
            for start in range(
                max(i - width + 1, 0), min(i, len(other_shingles) - width) + 1
            )
        )
        return any(
            len(passage & other) / len(passage | other) >= threshold for other in others
        )

    for doc_id, text in sorted(rows):
        words = text.encode().lower().split()
        shingles = [
            b" ".join(words[i : i + shingle_size])
            for i in range(len(words) - shingle_size + 1)
        ]
        passages = [
            frozenset(shingles[i : i + width]) for i in range(len(shingles) - width + 1)
        ]
        indexed = {shingle for shingle in shingles if shingle in inverted_index}
        candidates = {
            passage
            for passage in passages
            if len(passage & indexed) / len(passage) >= threshold
        }
        duplicates = {
            passage
            for passage in candidates
            if hash(passage) in seen or has_near_duplicate(passage)
        }
        matches.update(
            (doc_id, i) for i, passage in enumerate(passages) if passage in duplicates
        )
        seen.update(map(hash, passages))
        for i, shingle in enumerate(shingles):
            if (
                context_hash := hash(
                    (shingle, *shingles[max(i - width, 0) : i + width])
                )
            ) not in seen:
                seen.add(context_hash)
                inverted_index.setdefault(shingle, []).append((shingles, i))
    return matches


def load_reference_encoder(path):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def payload_digest(payload):
    return b32encode(sha1(payload).digest()).decode()
