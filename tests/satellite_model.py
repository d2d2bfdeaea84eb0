"""A satellite load done row by row in plain Python, to compare the real one with."""

from collections import namedtuple

Row = namedtuple("Row", "k driving v event load seq")


def get_changed_rows(rows, key, time):
    """The rows that differ from their predecessor among the first arrivals of each key and time."""
    firsts, last_value = {}, {}
    for row in sorted(rows, key=lambda row: (getattr(row, time), row.load, row.seq)):
        firsts.setdefault((getattr(row, key), getattr(row, time)), row)
    for (name, _), row in firsts.items():
        if last_value.get(name, ...) != row.v:
            yield row
        last_value[name] = row.v


def simulate_load(satellite, stored, batch):
    """The rows that one load adds, in the order of their arrival."""

    def is_loaded(row):
        times = [other.load for other in stored if other.k == row.k]
        return (
            any(time >= row.load for time in times)
            if satellite.versioned
            else row.load in times
        )

    fresh = {row for row in batch if not is_loaded(row)}
    if satellite.condense:
        candidates = [*(stored if satellite.compare_stored else []), *fresh]
        kept = set(get_changed_rows(candidates, "k", "load"))
        if satellite.event_time:
            kept.update(
                get_changed_rows(
                    candidates, "driving" if satellite.driving_key else "k", "event"
                )
            )
        fresh &= kept
    return sorted(fresh, key=lambda row: (row.load, row.seq))
