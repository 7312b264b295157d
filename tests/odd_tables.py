"""Small input tables in which everything odd is common. All names and texts are made up for the tests.

Values come from short lists, so ties, repeats and exact boundaries occur all the time. Commit times do not
follow versions, ids use all 64 bits, and any column that may be null often is.
"""

import random
from datetime import timedelta

from tests.support import at

IDS = [1, 1, 1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 0, -3, 2**63 - 1, -(2**63)]
VERSIONS = [0, *range(1, 400, 17), 2**40, 2**62]
RUN_IDS = [1, 2, 3, 4, 5, 6, 2**40]
CHANGE_TYPES = ["insert", "delete", "update_preimage", "update_postimage"] * 4 + [
    "INSERT",
    "upsert",
]
MANUFACTURERS = [
    "Acme",
    "Acme",
    " ACME ",
    "A  cme",
    "a cme",
    "Ørn",
    "ørn",
    "unknown",
    "",
    " ",
    "\tAcme",
    None,
]
NAMES = [
    "Lane Guard",
    "lane  guard ",
    "Park {car_name}",
    "Café",
    "Cafe\u0301",
    "車線",
    "😀",
    "\uffff",
    "",
    None,
]
NEWS = [
    "Recall issued",
    "Recall issued",
    "recall\tISSUED\r\n",
    'It\'s new: C:\\new "quoted" {core_feature} %s',
    "Énorme",
    "énorme",
    "No response from search service",
    " \t\n",
    "\u00a0",
    "",
    None,
    "long " * 3_000 + "tail",
]
ANSWERS = [
    *NEWS,
    "No new updates found.",
    "no new updates found",
    "Error: busy",
    "x" * 9_000 + "Error:",
]
URLS = [
    "https://a.example/1",
    "https://A.example:8/1",
    "http://me@b.example?x",
    "no address",
    "",
    None,
    None,
]
DAYS = [1, 2, 4, 7, 8, 9, 11, 15, 20]
# On March 9, the 2.5-hour offset falls in the North American daylight saving time gap.
OFFSETS = [0, 0, 0, -1e-6, 1e-6, 0.12, 150, 300, 300.000001, 600, 7_200, 9_000]
DURATIONS = [0, 1.5, 150, 299.999999, 300, 300.000001, 600, -2, 7_200, 7_200.000001]
PARAMETERS = [
    "1",
    " 2\n",
    "+3",
    "-3",
    "007",
    "\t1\r",
    "7.0",
    "1e3",
    "",
    None,
    "٣",
    "1 2",
    "+",
    "99",
    "1\x0b",
    "1L",
]
PARAMETERS += [str(2**63 - 1), str(2**63), str(-(2**63)), "0" * 30 + "4", "\u00a01"]
STATES = ["success", "success", "failed", "SUCCESS", None]


class EdgeCaseTableGenerator:
    """Random table generator whose output is deterministic for a given seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[dict]]:
        tasks = [self.task(task_id) for task_id in range(120)]
        responses = [
            self.response(response_id, self.pick(tasks)) for response_id in range(260)
        ]
        return {
            "car_features": self.with_copies(
                [self.feature(i) for i in sorted({*IDS, 30, 31} - {4, 5})]
            ),
            "feature_changes": self.with_copies(self.changes(responses)),
            "feature_history": self.with_copies(
                [self.history_row() for _ in range(110)]
            ),
            "feature_exports": self.with_copies(self.exports()),
            "table_commits": [
                self.commit(version)
                for version in self.random.sample([*VERSIONS, 5, 2**62 + 1], 14)
            ],
            "search_responses": self.with_copies(responses),
            "item_tasks": tasks[10:],
            "job_runs": [
                self.run(run_id) for run_id in self.random.sample([*RUN_IDS, 77], 7)
            ],
            "history_lookups": [self.lookup(lookup_id) for lookup_id in range(200)],
            "news_reviews": [self.review(review_id) for review_id in range(90)],
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 5) + [rows[0]] * 12
        self.random.shuffle(rows)
        return rows

    def time(self):
        return at(self.pick(DAYS), self.pick(OFFSETS))

    def later(self, timestamp):
        return timestamp + timedelta(seconds=self.pick(DURATIONS))

    def maybe(self, value):
        return None if self.random.random() < 0.2 else value

    def feature(self, feature_id: int | None) -> dict:
        """Generate a feature row. About half are seeded by the ID, so that unchanged values occur."""
        generator = (
            EdgeCaseTableGenerator(feature_id or 0)
            if self.random.random() < 0.5
            else self
        )
        return {
            "core_feature_id": feature_id,
            "car_manufacturer": generator.pick(MANUFACTURERS),
            "car_name": generator.pick(NAMES),
            "car_model": generator.pick(["One", " one", "Two", "", None]),
            "core_feature": generator.pick(NAMES),
            "core_feature_news": generator.pick(NEWS),
            "news_updated": self.pick(
                [generator.maybe(generator.time())] * 4 + [at(8)]
            ),
        }

    def changes(self, responses: list[dict]) -> list[dict]:
        commit_timestamps = {version: self.time() for version in VERSIONS}
        rows_by_key = {}
        for _ in range(420):
            response = self.pick(responses)
            feature_id = self.pick(
                [response["core_feature_id"]] * 5 + [self.random.randrange(40, 60)]
            )
            change_type, version = self.pick(CHANGE_TYPES), self.pick(VERSIONS)
            row = self.feature(feature_id) | {
                "_change_type": change_type,
                "_commit_version": version,
                "_commit_timestamp": commit_timestamps[version],
            }
            if (
                self.random.random() < 0.25
                and response["blocks"]
                and response["blocks"][0]
            ):
                row["core_feature_news"] = response["blocks"][0]["text"]
                row["_commit_timestamp"] = self.later(response["finished_at"])
            rows_by_key[feature_id, change_type, version] = row
        return list(rows_by_key.values())

    def history_row(self) -> dict:
        return self.feature(self.pick([*IDS[:-3], *range(30, 50)])) | {
            "effective_start_date": self.maybe(at(self.pick(DAYS))),
            "effective_end_date": self.maybe(at(self.pick(DAYS))),
            "is_current": self.pick([True, False, False, None]),
            "surrogate_key": self.pick([0, self.random.randrange(-5, 200), 2**40]),
        }

    def exports(self) -> list[dict]:
        rows = [
            self.feature(self.pick([*IDS, None]))
            | {"exported_at": at(self.pick(DAYS[:6]))}
            for _ in range(130)
        ]
        return [*rows, self.feature(None) | {"exported_at": at(self.pick([0, 3, 30]))}]

    def commit(self, version: int) -> dict:
        return {
            "commit_version": version,
            "committed_at": self.time(),
            "operation": "UPDATE",
        }

    def run(self, run_id: int) -> dict:
        started_at = at(self.pick(DAYS), self.pick([0, 0, 300]))
        return {
            "run_id": run_id,
            "trigger_kind": "schedule",
            "started_at": started_at,
            "ended_at": self.maybe(self.later(started_at)),
            "result_state": self.pick(STATES) if started_at < at(9) else "failed",
        }

    def task(self, task_id: int) -> dict:
        started_at = at(self.pick([2, 9]), self.pick(OFFSETS))
        return {
            "task_id": task_id,
            "run_id": self.pick([*RUN_IDS, 1, 1, 1]),
            "item_param": self.pick(PARAMETERS),
            "started_at": started_at,
            "ended_at": self.maybe(self.later(started_at)),
            "result_state": self.pick(STATES),
        }

    def response(self, response_id: int, task: dict) -> dict:
        requested_at = self.pick([task["started_at"], self.time()])
        blocks = [
            self.maybe(
                {"type": "text", "text": self.pick(ANSWERS), "url": self.pick(URLS)}
            )
            for _ in range(self.pick([0, 1, 1, 2, 4]))
        ]
        usage = {
            "input_tokens": 2**31 - 1,
            "output_tokens": self.pick([1024, 1025]),
            "searches": self.pick([5, 6]),
        }
        return {
            "response_id": response_id,
            "task_id": task["task_id"],
            "run_id": self.pick(RUN_IDS),
            "core_feature_id": self.pick(IDS),
            "requested_at": requested_at,
            "finished_at": self.later(requested_at),
            "blocks": self.pick([blocks] * 9 + [None]),
            "error_message": self.pick([None, None, None, "", "503 busy"]),
            "call_usage": self.maybe(
                {name: self.maybe(value) for name, value in usage.items()}
            ),
        }

    def lookup(self, lookup_id: int) -> dict:
        feature_id = self.pick([*IDS, 41, 42, 99, None])
        return {
            "lookup_id": lookup_id,
            "core_feature_id": feature_id,
            "as_of": self.maybe(self.time()),
        }

    def review(self, review_id: int) -> dict:
        return {
            "review_id": review_id,
            "response_id": self.random.randrange(120),
            "reviewed_at": at(self.pick([1, 2])),
            "significant": self.pick([True, False, None]),
        }
