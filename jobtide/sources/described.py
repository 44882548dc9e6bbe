"""Job feeds described by plain data: where a page's records are, where each field is, and its default."""

from __future__ import annotations

from jobtide.sources.normalize import FeedSpec, Rule, const, id_text, iso_time, salary, text

TEXT_FIELDS = ("title", "company", "location", "salary_currency", "description", "url")
FIELDS = ("source_id", "salary_min", "salary_max", "posted_date", *TEXT_FIELDS)


def feed_spec(description: dict) -> FeedSpec:
    """The rules of a feed from its description.

    ``source`` names the feed, ``records`` is the dotted path of the array of
    records in a page (empty if the page is that array) and ``skip`` the number of
    elements before the first record. ``fields`` gives for every output field either
    a fixed ``value`` or a ``path`` in the record, for texts with a ``default`` that
    stands for a missing key. A description with missing or unknown fields raises a
    ValueError.
    """
    fields = description["fields"]
    if set(fields) != set(FIELDS):
        raise ValueError(f"fields must be {', '.join(FIELDS)}")
    path = description.get("records", "")
    rules = {name: _rule(name, **where) for name, where in fields.items()}
    order = tuple(name for name, rule in rules.items() if rule.reject is not None)
    return FeedSpec(description["source"], rules, order, ("$." + path if path else "$", description.get("skip", 0)))


def _rule(name: str, path: str | None = None, default: str | None = None, value=None) -> Rule:
    if path is None:
        return const(value)
    if name == "source_id":
        return id_text(path)
    if name == "posted_date":
        return iso_time(path)
    return salary(path) if name.startswith("salary_m") else text(path, default)
