"""A cuckoo filter (Fan et al., 2014) and a bucket of distinct texts that uses it for lookups."""

from array import array
from collections.abc import Collection, Iterator
from dataclasses import dataclass

from xxhash import xxh3_64_intdigest

_SLOTS_PER_BUCKET = 4
_INITIAL_BUCKETS = 16
_MAX_EVICTIONS = 200


class CuckooFilter:
    """Stores 16-bit fingerprints in four-slot buckets. The false positive rate is about 1/8,000."""

    def __init__(
        self, data: bytes = bytes(2 * _SLOTS_PER_BUCKET * _INITIAL_BUCKETS)
    ) -> None:
        self._slots = array("H", data)
        self._mask = len(self._slots) // _SLOTS_PER_BUCKET - 1

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, key: bytes) -> bool:
        return self._slot_with(*self._locate(key)) is not None

    def add(self, key: bytes) -> bool:
        """Insert a key, returning False on overflow.

        An overflow drops a fingerprint, so the filter must then be rebuilt with `enlarged`.
        """
        fingerprint, bucket, alt_bucket = self._locate(key)
        for eviction in range(_MAX_EVICTIONS):
            free_slot = self._slot_with(0, bucket, alt_bucket)
            if free_slot is not None:
                self._slots[free_slot] = fingerprint
                return True
            victim = (
                alt_bucket * _SLOTS_PER_BUCKET
                + (fingerprint + eviction) % _SLOTS_PER_BUCKET
            )
            fingerprint, self._slots[victim] = self._slots[victim], fingerprint
            bucket = alt_bucket
            alt_bucket = self._other_nest(alt_bucket, fingerprint)
        return False

    def remove(self, key: bytes) -> None:
        """Remove a key. The key must have been added previously."""
        self._slots[self._slot_with(*self._locate(key))] = 0

    def enlarged(self, keys: Collection[bytes]) -> "CuckooFilter":
        """Return a new filter with at least twice the capacity.

        The original keys are required because fingerprints cannot be rehashed.
        """
        resized = CuckooFilter(bytes(4 * len(self._slots)))
        return resized if all(map(resized.add, keys)) else resized.enlarged(keys)

    def _locate(self, key: bytes) -> tuple[int, int, int]:
        key_hash = xxh3_64_intdigest(key)
        fingerprint = key_hash >> 48 or 1
        bucket = key_hash & self._mask
        return fingerprint, bucket, self._other_nest(bucket, fingerprint)

    def _other_nest(self, bucket: int, fingerprint: int) -> int:
        return (
            bucket ^ xxh3_64_intdigest(fingerprint.to_bytes(2, "little"))
        ) & self._mask

    def _slot_with(self, fingerprint: int, *buckets: int) -> int | None:
        for bucket in buckets:
            slots = self._slots[
                bucket * _SLOTS_PER_BUCKET : (bucket + 1) * _SLOTS_PER_BUCKET
            ]
            if fingerprint in slots:
                return bucket * _SLOTS_PER_BUCKET + slots.index(fingerprint)
        return None


@dataclass
class Entry:
    """A distinct text with its largest document id and its occurrence count."""

    digest: bytes
    text: bytes
    keep_id: int | None
    group_size: int


class TextBucket:
    """A set of distinct texts. Filter misses are definitive; hits are verified against the text."""

    def __init__(self) -> None:
        self.filter = CuckooFilter()
        self._content: dict[bytes, list[Entry]] = {}

    def __iter__(self) -> Iterator[Entry]:
        return (entry for entries in self._content.values() for entry in entries)

    def restore(self, entry: Entry) -> None:
        """Load a persisted entry without updating the filter, which already has its digest."""
        self._content.setdefault(entry.digest, []).append(entry)

    def insert(self, new_entry: Entry) -> None:
        digest_matches = self._with_digest(new_entry.digest)
        for entry in digest_matches:
            if entry.text == new_entry.text:
                ids = [
                    doc_id
                    for doc_id in (entry.keep_id, new_entry.keep_id)
                    if doc_id is not None
                ]
                entry.keep_id = max(ids, default=None)
                entry.group_size += new_entry.group_size
                return
        needs_fingerprint = not digest_matches
        self.restore(new_entry)
        if needs_fingerprint and not self.filter.add(new_entry.digest):
            self.filter = self.filter.enlarged(self._content.keys())

    def delete(self, target: Entry) -> None:
        if digest_matches := self._with_digest(target.digest):
            digest_matches[:] = [
                entry for entry in digest_matches if entry.text != target.text
            ]
            if not digest_matches:
                del self._content[target.digest]
                self.filter.remove(target.digest)

    def _with_digest(self, digest: bytes) -> list[Entry]:
        return self._content.get(digest, []) if digest in self.filter else []
