"""Small tables with known answers, all made up for the tests."""

from __future__ import annotations

import datetime as dt

import pandas as pd

SITE = "https://profiles.test"
BLANK = dict(matched_club="", url="", value_raw="", value="", updated_at="", status="")


def record(name: str, number: int, clubs: list[str], value: str) -> str:
    """A result row of a search page."""
    links = "".join(f'<a href="/c/startseite/verein/{i}">{club}</a>' for i, club in enumerate(clubs, 1))
    link = f'<a title="x" href="/p/profil/spieler/{number}">{name}</a>'
    return f'<tr class="odd"><td>{link}</td><td>{links}</td><td class="rechts hauptlink">{value}</td></tr>'


def page(*records: str) -> str:
    return '<table class="items"><tbody>' + "\n".join(records) + "</tbody></table>"


def url(number: int) -> str:
    return f"{SITE}/p/profil/spieler/{number}"


PLAYERS = [
    (1, "Ana Lima", "Club A"), (2, "Bo Nilsen", "Club B"), (3, "Cy Young", "Club C"), (4, "Di Caro", "Club D"),
    (5, "Ed Fox", "Club E"), (6, "No Page", "Club F"), (7, "Flo Tie", ""),
]

PAGES = [
    # The second has the right club and wins, but no value.
    ("Ana Lima", "primary", page(record("Ana Lima", 11, ["Club B"], "€1m"), record("Ana Lima", 12, ["Club A"], ""), record("Ana Maria Lima", 13, ["Club A"], "€2.50m")), None),
    ("Bo Nilsen", "primary", page(record("Bo Nilsen", 21, ["Club B"], "€750k")), None),
    ("Cy Young", "primary", page("<tr><td>No results found.</td></tr>"), None),
    ("Cy Young", "fallback", page(record("Cy Young", 31, ["Club C"], "€3m")), None),
    ("Di Caro", "primary", page(), None),
    ("Di Caro", "fallback", None, "HTTPError: 429"),
    ("Ed Fox", "primary", page(record("Zoe Quist", 51, ["Club E"], "€9m")), None),
    ("Flo Tie", "primary", page(record("Flo Tie", 61, ["Club G"], "€1m"), record("Flo Tie", 62, ["Club H"], "€2m")), None),
]

PROFILES = [
    (1, "Ana Lima", ["Club A"], "€1m"), (2, "Ana Maria Lima", ["Club B"], "-"),
    (3, "Bo Nilsen", ["Norway", "Club C"], "€5m"), (4, "B. Nilsen", ["Club B"], ""),
]


def write(folder: str) -> str:
    """Write the tables that page resolution and the catalogue join read."""
    ledger = [dict(row_id=i, player=p, squad=s) | BLANK for i, p, s in PLAYERS]
    pd.DataFrame(ledger).to_parquet(f"{folder}/value_ledger.parquet")
    at = dt.datetime(2024, 1, 1)
    pages = [
        dict(snapshot_id=i, request_key=k, tier=t, url=f"{SITE}/find?query=x", html=h, error=e, fetched_at=at)
        for i, (k, t, h, e) in enumerate(PAGES)
    ]
    pd.DataFrame(pages).astype({"fetched_at": "datetime64[us]"}).to_parquet(f"{folder}/search_snapshots.parquet")
    profiles = [
        dict(profile_id=i, display_name=n, profile_url=url(i), position="DF", birth_year=2000, labels=labels, value_raw=v)
        for i, n, labels, v in PROFILES
    ]
    pd.DataFrame(profiles).to_parquet(f"{folder}/player_profiles.parquet")
    sheet = [dict(row_id=1, player="Ana Lima", squad="Club A"), dict(row_id=2, player="bo  NILSEN", squad=""), dict(row_id=3, player="Nilsen", squad="Club C")]
    pd.DataFrame(sheet).to_parquet(f"{folder}/squad_sheet.parquet")
    return folder
