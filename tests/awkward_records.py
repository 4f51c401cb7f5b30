"""Synthetic edge-case records with many nulls, duplicates, ties and malformed strings.

The data is skewed: one device has a third of the inspections, orders, alterations and incidents.
"""

from __future__ import annotations

import random

SKEWED_DEVICE_ID = 7
DEVICE_IDS = [0, -3, SKEWED_DEVICE_ID, 2**40, 2**63 - 1, *range(10, 150)]
NAN, INFINITY = float("nan"), float("inf")

DATE_STRINGS = [
    *(f"2015-0{month}-1{day}" for month in (1, 2, 3) for day in (0, 5)),
    *(
        "1/10/2015",
        "03/15/2015",
        "12/31/2016",
        "2/29/2016",
        "2015-03-08 02:30:00",
        "1400-01-01",
    ),
    *(
        "2015-02-30",
        "25/11/2016",
        "2015-1-5",
        " 2015-01-10",
        "2015-01-10\n",
        "2015-01-10T08:00:00",
    ),
    *("2015-01-10 24:00:00", "0000-00-00", "0000-01-01", "unknown", "0", "", None),
]
EXPIRY_DATES = [
    *["01-Apr-23", "1-apr-23", "30-APR-23", "15-Jan-15"] * 4,
    *(
        "31-Dec-68",
        "01-Jan-69",
        "29-Feb-96",
        "29-Feb-00",
        "29-Feb-99",
        "31-Apr-23",
        "00-Jan-20",
    ),
    *(
        "01-Apr-2023",
        "01-April-23",
        "01-Xyz-23",
        " 01-Apr-23",
        "2023-04-01",
        "0",
        "",
        None,
    ),
]
LOCATIONS = [
    *["1 MILL RD ON CA"] * 12,
    *(
        "1 mill road qc ca",
        "1\u00a0MILL RD ON CA",
        "\t1 MILL RD ON CA ",
        '1 "A", B\\\r\nÉ 😀😀 CA',
    ),
    *("1A MILL RD ON CA", "N/A", "ABCD", "AB", "A", " ", "", None),
]
ADDRESSES = ["2 QUAY ST", "", "N/A", " padded ", 'a,"b"\nc', "back\\", None]
INSPECTION_TYPES = [
    *["Routine Visit"] * 8,
    *(
        "Routine visit",
        "Partial Test",
        "Partial  Test",
        "Temp. `Check` (A), é",
        "😀",
        "～",
        None,
    ),
]
OUTCOMES = [
    *["Passed"] * 7,
    *["PASSED"] * 6,
    *[""] * 6,
    *("Follow up", "Follow up ", "Other", "Shutdown", None, None),
]
ORDER_TEXTS = [
    *(
        "Replace the door rope.",
        "REPLACE_the-door;ROPE",
        "Test brake 7",
        "clean pit, café",
    ),
    *(
        "zzz " * 127 + "door rope",
        'say "rope"\r\nnow\r',
        "tab\t\\",
        " ",
        "",
        "N/A",
        "nan",
        None,
    ),
]
SENTENCES = [
    *["The fire crew arrived.", "Fire, 12 crews!", "door door door door"] * 3,
    *(
        "Doors stuck; the door's glass broke",
        "ELEVATORS and an elevator's car",
        "eleELEVATORvator",
    ),
    *(
        "it's 5's 5s r2d2 a_b ''quoted'' boss's's bosses boss bos s",
        "does doe cars' l'étage",
    ),
    *("Straße ÉTAGE passenger’s 電梯 😀", "laid lay lies", "", " "),
]
TOKENS = ["replace", "the", "door", "rope", "test", "brake", "7", "café", "pit"]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(5)
    choice = rng.choice

    def sample_device_id() -> int | None:
        return (
            SKEWED_DEVICE_ID
            if rng.random() < 1 / 3
            else choice([*DEVICE_IDS, 900, None, None])
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 10)

    def make_installation(device_id: int | None, location: str | None) -> tuple:
        status = choice([*["Active"] * 9, "active", "Inactive", None])
        device_type = choice(
            [*["Passenger Elevator", "LULA Elevator"] * 4, "Escalator", None]
        )
        return device_id, location, status, device_type, choice(ADDRESSES)

    statuses = [*["ACTIVE"] * 12, "Active", "ACTIVE ", "TERMINATED", None]
    licences = [
        (
            device_id,
            choice(LOCATIONS),
            choice(statuses),
            choice(EXPIRY_DATES),
            choice(ADDRESSES),
            choice(ADDRESSES),
        )
        for device_id in [*DEVICE_IDS, *range(200, 210)]
        if device_id != SKEWED_DEVICE_ID
    ]
    installations = [
        *(
            make_installation(row[0], choice([row[1], row[1], choice(LOCATIONS)]))
            for row in licences[:-2]
        ),
        *(
            make_installation(choice([*DEVICE_IDS[3:], 900, None]), choice(LOCATIONS))
            for _ in range(40)
        ),
        *(
            make_installation(SKEWED_DEVICE_ID, choice(LOCATIONS[11:14]))
            for _ in range(24)
        ),
    ]
    licences.append((SKEWED_DEVICE_ID, LOCATIONS[0], "ACTIVE", "01-Apr-23", None, ""))

    inspections = [
        (
            rng.randrange(2400),
            sample_device_id(),
            choice(DATE_STRINGS),
            choice(INSPECTION_TYPES),
            choice(OUTCOMES),
        )
        for _ in range(2400)
    ]
    inspections += [
        (*row[:4], choice(OUTCOMES)) for row in rng.sample(inspections, 200)
    ]
    inspections += [
        (
            5,
            sample_device_id(),
            choice(DATE_STRINGS),
            choice(INSPECTION_TYPES),
            f"memo {n}",
        )
        for n in range(30)
    ]
    inspections += [
        (9001, 200, "2015-01-10", "Routine Visit", "Passed"),
        (9002, 201, None, None, None),
        (9003, 201, None, None, "Passed"),
        (9004, 202, None, None, None),
    ]
    orders = [
        (
            choice([rng.randrange(2500)] * 8 + [5, None]),
            sample_device_id(),
            choice(DATE_STRINGS),
            choice(ORDER_TEXTS),
            choice(ORDER_TEXTS),
            choice(
                [None, None, None, NAN, 0.0, 0.1, 2.5, 1e-300, rng.random(), INFINITY]
            ),
        )
        for _ in range(500)
    ]
    alterations = [
        (
            sample_device_id(),
            choice(["Refit", "REFIT", "", None]),
            choice(["Open", "Open ", None]),
        )
        for _ in range(900)
    ]
    incidents = [
        (
            rng.randrange(150),
            sample_device_id(),
            " ".join(rng.choices(SENTENCES, k=rng.randrange(4))),
        )
        for _ in range(300)
    ]
    vectors = [[rng.randrange(-64, 64) / 32 for _ in range(384)] for _ in TOKENS]
    vectors[2][:3], vectors[3], vectors[4] = (
        [None, NAN, INFINITY],
        vectors[3][:9],
        vectors[4] * 2,
    )
    return {
        "licences": licences,
        "installations": add_duplicates(installations),
        "inspections": add_duplicates(inspections),
        "inspection_orders": add_duplicates(orders),
        "alterations": alterations,
        "incidents": add_duplicates([*incidents, (999, 10, None), (998, 300, None)]),
        "stop_words": [("the",), ("AND",), ("an",), ("it",), ("does",)],
        "lemma_forms": [
            ("laid", "lay"),
            ("lay", "lie"),
            ("stuck", "Stick"),
            ("broke", "the"),
        ],
        "encoder_tokens": list(zip(TOKENS, vectors)),
    }
