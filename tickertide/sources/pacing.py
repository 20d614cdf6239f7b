"""Per-host rate limiting shared across all workers.

Wall-clock time is divided into slots slightly longer than the pause, assigned to workers round-robin. A request may
only start at the beginning of its worker's slot, so requests to a host are at least one pause apart across workers.
Adding workers lets slow responses overlap without raising the rate. Clock skew can shift slots but cannot add any.

This requires no coordination between workers. Only host backoffs are shared, through marker files in shared storage.
"""

import time
from collections.abc import Iterable
from hashlib import sha256
from zlib import crc32

from pyarrow.fs import FileSelector, FileSystem

# Approximate wake-up precision of a sleeping process.
_MIN_TOLERANCE_SECONDS = 0.005


class RateLimiter:
    """Schedules request slots for ``worker``, a zero-based index among ``workers`` workers."""

    def __init__(self, pause: float, worker: int, workers: int):
        self._leeway = max(pause / 10, _MIN_TOLERANCE_SECONDS) if pause else 0.0
        self._cycle = (pause + self._leeway) * workers
        self._phase = worker / workers
        self._rested_until: dict[str, float] = {}

    def next_turn(self, host: str, now: float) -> float:
        """Return the earliest time at or after ``now`` when a request to the host may start."""
        earliest = max(now, self._rested_until.get(host, now))
        if not self._cycle:
            return earliest
        # Offset slots per host so that a worker's slots for different hosts do not collide.
        cycle_offset = (
            earliest - self._cycle * (self._phase + crc32(host.encode()) / 2**32)
        ) % self._cycle
        return (
            earliest
            if cycle_offset < self._leeway
            else earliest + self._cycle - cycle_offset
        )

    def wait(self, hosts: Iterable[str]) -> tuple[str, float]:
        """Block until a host may be called, then return that host and the current time. Missed slots are skipped."""
        while True:
            now = time.time()
            next_slot, host = min((self.next_turn(host, now), host) for host in hosts)
            if next_slot <= now:
                self._rested_until[host] = now + 2 * self._leeway
                return host, now
            time.sleep(next_slot - now)

    def rest(self, host: str, seconds: float) -> None:
        """Back off from a host for ``seconds`` without blocking requests to other hosts."""
        self._rested_until[host] = max(
            self._rested_until.get(host, 0.0), time.time() + seconds
        )


class BackoffRegistry:
    """Shares per-host backoff deadlines between the workers of a run through a directory of marker files.

    Markers are empty files with all data encoded in the name, so one listing reads the whole registry and partial
    writes are never visible. A worker deletes its previous marker for a host when it writes a new one.
    """

    def __init__(self, store: FileSystem, folder: str, worker: int):
        self._store = store
        self._folder = folder
        self._worker = worker
        self._posted: dict[str, str] = {}
        store.create_dir(folder)

    @staticmethod
    def _label(host: str) -> str:
        return sha256(host.encode()).hexdigest()[:16]

    def post(self, host: str, seconds: float) -> None:
        marker_path = (
            f"{self._folder}/{self._label(host)}-{self._worker}-{time.time() + seconds}"
        )
        self._store.open_output_stream(marker_path).close()
        if (previous_path := self._posted.get(host, marker_path)) != marker_path:
            self._store.delete_file(previous_path)
        self._posted[host] = marker_path

    def rests(self, hosts: Iterable[str]) -> list[tuple[str, float]]:
        """Return ``(host, remaining seconds)`` for each unexpired backoff marker of the given hosts."""
        markers = (
            entry.base_name.split("-")
            for entry in self._store.get_file_info(FileSelector(self._folder))
        )
        active = [
            (digest, remaining)
            for digest, _, expiry in markers
            if (remaining := float(expiry) - time.time()) > 0
        ]
        hosts_by_digest = {self._label(host): host for host in hosts} if active else {}
        return [
            (hosts_by_digest[digest], remaining)
            for digest, remaining in active
            if digest in hosts_by_digest
        ]
