"""Generate small input tables that cover the edge cases the schemas allow.

All data is synthetic, and much of it is deliberately malformed. Values come from short lists, so duplicates and ties
are common, and the data is skewed so that the first value of each list accounts for at least a third of the rows.
"""

import json
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta

MEMBERS = [
    "0007",
    "7",
    "",
    None,
    " 7",
    "Zoë",
    *[str(number) for number in range(100, 118)],
]
FLIGHTS = ["ZZ1", "zz1", "ZZ2", "QQ30", "No", "", None]
AIRPORTS = ["OSL", "LIS", "AMS", "BOS", "SYD", "DEL", "osl", " LIS", "", None]
CHANNELS = ["website", " Website ", "kiosk", "café", "", None]
POINTS = [1000, 1001, 990, 1200, 9000, 30000, 0, -30000, 2**31 - 1, -(2**31), None]
REFERENCES = [
    "TXN-1-HOT",
    None,
    None,
    None,
    "txn-1-hot",
    "",
    *[f"TXN-{number}-AB" for number in range(400)],
]
SENDERS = ["relay", "Relay", "north", "south", "", None]
DAYS = [
    date(2024, 3, 1),
    *[
        date(2023, 3, 1) + timedelta(days)
        for days in (0, 1, 2, 30, 120, 121, 364, 365, 367, 487, 488, 600, 671, 672)
    ],
    date(1970, 1, 1),
    date(2999, 12, 31),
    None,
]
JSON_DATES = [
    "2025-01-05",
    "2025-1-5",
    "2025",
    "2025-02",
    " 2025-01-05T23:59Z",
    "2025-02-30",
    "05/01/2025",
    "",
    None,
]

TEXT_ATTRIBUTES = {
    "tier_status": ["Gold", "GOLD", "Jade", "Ópal"],
    "booking_class": ["J", "Y", ""],
    "additional_miles": ["500", "007", "99999999999"],
    "fare_paid": ["EUR 12.50", "EUR 2", "USD 0", "eur 5", "EUR 1.234"],
    "feedback_rating": ["4/5", "8/10", "2/5", "6/5", "0/0", "skipped"],
    "lounge_access": ["Yes"],
    "agent_comment": [
        "baggage was lost",
        "lost baggage again",
        "upgrade wanted",
        "the",
    ],
}
MALFORMED_ATTRIBUTES = [
    "{}",
    "",
    "[]",
    "null",
    '{"tier_status": "Gold"',
    '{"tier_status": "Gold"} and more',
]
MARKERS = [
    "\n--- End of Transaction ---\n",
    "---end of transaction---",
    "\r\n*PARTIAL DATA*\r\n",
    "\n\n",
]
EXTRA_LINES = [
    "Tier Status: Gold",
    "Fare Paid= EUR 2,400",
    "Special Request: , none",
    "PARTNER: Cars | Hotels",
    "No lounge access .",
    "Gate Change: B12",
    "Card Holder: 55",
    "Receipt= TXN-9-R",
    "*RECORD MODIFIED*",
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    gen = _DataGenerator(seed)
    messages = [
        {"message_id": n, **gen.receipt(), "payload": gen.damaged(gen.loose())}
        for n in range(60)
    ]
    transactions = [gen.stored() for _ in range(600)]
    return {
        "text_files": gen.files(
            [gen.log() for _ in range(30)] + ["\ufeff", MARKERS[0] * 2]
        ),
        "json_files": gen.files(
            [gen.document() for _ in range(30)]
            + ["[]", "[{}, 3]", "{}\n{}", "7", "junk"]
        ),
        "text_records": [
            {**gen.receipt(), "body": body}
            for body in [None, "", " ", *gen.records(90)]
        ],
        "json_messages": messages + messages[:1] * 30 + messages[1:9],
        "flat_messages": [
            {**gen.receipt(), "payload": gen.damaged(gen.flat())} for _ in range(40)
        ],
        "nested_records": [
            {"record_id": n, **gen.receipt(), **gen.nested()} for n in range(200)
        ],
        "processed_txns": transactions + transactions[:20],
        "redemptions": [
            gen.redemption(n, gen.choice(transactions)["loaded_at"]) for n in range(300)
        ],
    }


def split_into_batches(
    tables: dict[str, list[dict]], num_batches: int = 3
) -> list[dict[str, list[dict]]]:
    """Randomly assign each table's rows to batches, ignoring their timestamps."""
    rng = random.Random(0)
    batches = [{name: [] for name in tables} for _ in range(num_batches)]
    for name, rows in tables.items():
        for row in rows:
            rng.choice(batches)[name].append(row)
    return batches


class _DataGenerator(random.Random):
    def skewed(self, values: Sequence):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def sometimes(self, value):
        return value if self.random() < 0.85 else None

    def moment(self) -> datetime:
        """Return a timestamp on a two-hour grid, covering exact 4, 24 and 48 hour gaps and an hour skipped by DST."""
        return datetime(2025, 3, 5) + timedelta(
            hours=2 * self.randrange(90), microseconds=self.choice([0, 0, 1])
        )

    def receipt(self) -> dict:
        return {"received_at": self.moment()}

    def redemption(self, redemption_id: int, loaded_at: datetime) -> dict:
        return {
            "redemption_id": redemption_id,
            "customer_id": self.skewed(MEMBERS),
            "redeemed_at": loaded_at
            + timedelta(self.choice([0, 0, 1, -400, 365, 366])),
            "points": self.skewed([9000, *POINTS]),
        }

    def files(self, contents: list[str]) -> list[dict]:
        return [
            {
                "file_id": n,
                "sender": self.skewed(SENDERS),
                "arrived_at": self.moment(),
                "content": content,
            }
            for n, content in enumerate(
                [*contents, None, "", "", " \n", *contents[:1] * 12]
            )
        ]

    def fields(self, num_references: int = 40) -> dict:
        return {
            "customer_id": self.skewed(MEMBERS),
            "flight_no": self.skewed(FLIGHTS),
            "departure": self.skewed(AIRPORTS),
            "arrival": self.skewed(AIRPORTS[1:]),
            "transaction_date": self.skewed(DAYS),
            "earned_points": self.skewed(POINTS),
            "transaction_ref": self.skewed(REFERENCES[:num_references]),
            "channel": self.skewed(CHANNELS),
        }

    def extras(self) -> dict:
        info = {
            "class": self.skewed(["Business", "First", None]),
            "baggage_allowance": self.skewed(["23kg", "32 kg", "2 bags", None]),
            "lounge_access": self.skewed([True, False, None]),
        }
        promotion = {
            "code_used": self.skewed(["SPRING", " spring ", "FALL", " ", None]),
            "bonus_points": 2**31 - 1,
        }
        return {
            "additional_info": self.sometimes(info),
            "promo_details": self.sometimes(promotion),
        }

    def stored(self) -> dict:
        feed = self.choice(["text", "json"])
        attributes = {
            key: self.choice(values)
            for key, values in TEXT_ATTRIBUTES.items()
            if self.random() < 0.5
        }
        additional_data = self.sometimes(
            json.dumps(attributes if feed == "text" else self.extras())
        ) or self.choice(MALFORMED_ATTRIBUTES)
        row = self.fields(len(REFERENCES))
        if self.random() < 0.3:
            row |= {
                "flight_no": self.choice(FLIGHTS[:3]),
                "departure": "OSL",
                "arrival": "LIS",
            }
        loaded_at = datetime(2024, 3, 8, 2, 30) + timedelta(
            self.skewed([0, 1, 2, -372, -300, 30, 31, 270, 280])
        )
        return {
            **row,
            "additional_data": additional_data,
            "source_type": feed,
            "loaded_at": loaded_at,
        }

    def nested(self) -> dict:
        row = self.fields()
        flight = {name: row[name] for name in ("flight_no", "departure", "arrival")} | {
            "date": self.skewed(JSON_DATES)
        }
        transaction = {
            name: row[name] for name in ("earned_points", "transaction_ref", "channel")
        }
        structs = {
            "flight_details": self.sometimes(flight),
            "transaction_info": self.sometimes(transaction),
        }
        return {"customer_id": row["customer_id"], **structs, **self.extras()}

    def loose(self) -> dict:
        """Return a nested record that may deviate from the declared schema."""
        schema_deviations = [
            {},
            {"customer_id": 7},
            {"Customer_ID": "8"},
            {"flight_details": "OSL-LIS"},
            {
                "transaction_info": {
                    "earned_points": self.choice(["12", 1.5, 2**31]),
                    "channel": "kiosk",
                }
            },
            {"additional_info": {"lounge_access": "true", "meal": None}},
            {"promo_details": ["SPRING"]},
            {
                "device": {"app": {"build": self.choice([12, None, "b"])}},
                "vouchers": [{"kind": "meal"}],
            },
        ]
        return self.nested() | self.skewed(schema_deviations)

    def flat(self) -> dict:
        overrides = {
            "transaction_date": self.skewed(JSON_DATES),
            "earned_points": self.skewed([5, "5", 5.5, 2**31]),
        }
        return (
            self.fields()
            | overrides
            | {"additional_data": '{"a": "b"}', "source_type": "text", "other": 1}
        )

    def damaged(self, value: dict) -> str | None:
        text = json.dumps(value)
        return self.sometimes(text) or self.choice(
            [None, "", text[:-9], f"[{text}]", "42", text + "x"]
        )

    def document(self) -> str:
        text = json.dumps(
            [self.loose() for _ in range(self.randint(1, 6))],
            indent=self.choice([None, 2]),
        )
        return self.sometimes(text) or text[: len(text) * 2 // 3]

    def record(self) -> str:
        key_value_template = (
            "Customer ID : {customer_id}\nFlight No: {flight_no}\nDeparture= {departure}\nArrival: {arrival}\n"
            "Date: {transaction_date}\nEarned Points: {earned_points}\nTransaction Ref: {transaction_ref}\n"
            "Channel:\u00a0{channel}"
        )
        free_text_template = (
            "Customer {customer_id}: earned {earned_points}0 points for flight {flight_no} from {departure} to "
            "{arrival} on {transaction_date}. Date: 2025-02-30\nTXREF={transaction_ref} | Source={channel}"
        )
        return "\n".join(
            [
                self.skewed([key_value_template, free_text_template]).format(
                    **self.fields()
                ),
                *self.sample(EXTRA_LINES, 3),
            ]
        )

    def records(self, count: int) -> list[str]:
        return [self.sometimes(self.record()) or "junk" for _ in range(count)]

    def log(self) -> str:
        return "".join(
            record + self.skewed(MARKERS) for record in self.records(self.randint(1, 6))
        )
