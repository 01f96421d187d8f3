"""The stretch of successive changes over which a value falls most, as a user aggregate."""

from __future__ import annotations

from typing import NamedTuple


class Stretch(NamedTuple):
    fall: int
    start: int  # places in the rows seen so far
    end: int
    first_id: int
    last_id: int

    def moved(self, by: int) -> Stretch:
        return self._replace(start=self.start + by, end=self.end + by)

    def joined(self, later: Stretch) -> Stretch:
        return Stretch(self.fall + later.fall, self.start, later.end, self.first_id, later.last_id)


def _deepest(*stretches: Stretch) -> Stretch:
    """The one with the greatest fall; of equal ones that which starts first, then that which ends first."""
    return min(stretches, key=lambda s: (-s.fall, s.start, s.end))


class Part(NamedTuple):
    """What must be known of successive rows to join them with those before and after."""

    whole: Stretch
    best: Stretch
    head: Stretch  # the best of those that begin with the first row
    tail: Stretch  # the best of those that end with the last row


class DeepestFall:
    """Aggregate of ``(id, change)`` rows: ``first_id, last_id, changes, fall``, or no row without a fall above 0."""

    schema = "first_seq long, last_seq long, changes long, fall long"

    def create(self) -> Part | None:
        return None

    def add(self, part: Part | None, row: tuple[int, int]) -> Part:
        place = 0 if part is None else part.whole.end + 1
        one = Stretch(-row[1], place, place, row[0], row[0])
        if part is None:
            return Part(one, one, one, one)
        whole = part.whole.joined(one)
        tail = part.tail.joined(one) if part.tail.fall >= 0 else one
        return Part(whole, part.best if part.best.fall > tail.fall else _deepest(part.best, tail),
                    whole if whole.fall > part.head.fall else part.head, tail)

    def merge(self, a: Part | None, b: Part | None) -> Part | None:
        if a is None or b is None:
            return a or b
        whole, best, head, tail = (s.moved(a.whole.end + 1) for s in b)
        return Part(a.whole.joined(whole), _deepest(a.best, best, a.tail.joined(head)),
                    _deepest(a.head, a.whole.joined(head)), _deepest(tail, a.tail.joined(whole)))

    def result(self, part: Part | None) -> tuple[int, int, int, int] | None:
        if part is None or part.best.fall <= 0:
            return None
        best = part.best
        return best.first_id, best.last_id, best.end - best.start + 1, best.fall
