"""Small synthetic test feeds with a high rate of edge cases.

One hot key accounts for a third of each feed. Timestamps include ties, values exactly on the jobs'
bounds, late arrivals and dates before 1970. Nullable columns have occasional nulls, and some records
are duplicated.
"""

import random
from datetime import UTC, datetime, timedelta

START = 1_741_046_400

_GAPS = (
    [0] * 40
    + [1] * 30
    + [2, 3, 3, 4, 9, 10, 11] * 6
    + [60, 299, 300, 899, 900, 901, 1800, 1801, 3599, 3600]
)
_URLS = [
    "/a.html",
    "/b.xhtml",
    "/checkout.html",
    "/go?to=/a.html",
    "/a.HTML",
    "/a.html?x=1",
    "",
    " /a.html",
    "/login",
]
_WIDE_URLS = ["/ｓ.html", "/\U0001f381.html", "/" + "x" * 3000 + ".html"]
_ADDRESSES = ["", "-", "2001:db8::1", *[f"192.0.2.{host}" for host in range(12)]]

# Malformed lines mapped to their rejection reason. Unusual but valid lines map to None.
BEHAVIOR_EDGE_CASES = {
    None: "blank",
    "": "blank",
    " \t ": "blank",
    "user,item,category,behavior,time": "bad_number",
    "1;2;3;pv;4": "too_short",
    "1,2,3,pv": "too_short",
    "1,2,3,pv,": "bad_number",
    f"1,2.0,3,pv,{START}": "bad_number",
    f'1,"2",3,pv,{START}': "bad_number",
    f"1,2,2147483648,pv,{START}": "bad_number",
    f"9223372036854775808,2,3,pv,{START}": "bad_number",
    f"1,+,3,pv,{START}": "bad_number",
    f"1,٣,3,pv,{START}": "bad_number",
    f"1,2\x7f,3,pv,{START}": "bad_number",
    f"1,2 ,3,pv,{START}": "bad_number",
    f"1,2 2,3,pv,{START}": "bad_number",
    f" +1 ,\t007\x00,-3, pv\t,{START}\n": None,
    f"-9223372036854775808,2,3,,{START},more,页面": None,
    f'1,2,3,"pv",{START}': None,
    f"1,2,3,pv ,{START}": None,
}
ACCESS_EDGE_CASES = {
    None: "blank",
    "        ": "blank",
    "# rotated": "too_short",
    "192.0.2.1 - - 04/03/2025:00:00:01 +0000 GET": "too_short",
    "192.0.2.1 - - 04/03/2025:00:00:01 +0000 GET \t": "too_short",
    "192.0.2.1\t-\t-\t04/03/2025:00:00:01\t+0000\tGET\t/a": "too_short",
    "192.0.2.1  - - 04/03/2025:00:00:01 +0000 GET /a": "bad_time",
    "192.0.2.1 - - [04/03/2025:00:00:01] +0000 GET /a": "bad_time",
    "192.0.2.1 - - 04/Mar/2025:00:00:01 +0000 GET /a": "bad_time",
    "192.0.2.1 - - 4/03/2025:00:00:01 +0000 GET /a": "bad_time",
    "192.0.2.1 - - 29/02/2025:00:00:01 +0000 GET /a": "bad_time",
    "192.0.2.1 - - 00/00/2025:00:00:01 -0130 GET /a": "bad_time",
    "192.0.2.1 - - 99/13/2025:99:99:99 +9999 GET /a": "bad_time",
    "192.0.2.1 - - 04/03/2025:24:00:00 +0000 GET /a": "bad_time",
    "192.0.2.1 - - 04/03/2025:00:00:60 +0000 GET /a": "bad_time",
    "192.0.2.1 - - 29/02/2024:23:59:59 UTC GET /a HTTP/1.1 200": None,
    "-  - \t04/03/2025:00:00:01 -0500 get /a\t ": None,
    "192.0.2.1 - - 10/10/1582:00:00:00 +0000 GET /old": None,
}


def make_edge_case_feeds(seed=7, size=700):
    """Generate the rows of every feed as tuples in schema order."""
    rng = random.Random(seed)

    def pick(values, hot_key=None):
        if hot_key is not None and rng.random() < 1 / 3:
            return hot_key
        return None if rng.random() < 0.03 else rng.choice(values)

    def generate_rows(make_record, count=size):
        """Generate records with mostly increasing timestamps, prepend ``seq`` and return them shuffled."""
        clock, rows = START, []
        for _ in range(count):
            clock += rng.choice(_GAPS)
            lateness = rng.choice([1, 2, 61, 700, 4000]) if rng.random() < 0.08 else 0
            time = rng.choices(
                [clock - lateness, rng.choice([-3601, -9, -3, -1, 0, 1, 4]), None],
                [94, 4, 2],
            )[0]
            rows += [make_record(time)] * rng.choices([1, 2, 14], [90, 9, 1])[0]
        sequenced_rows = [(10 * index - 500, *row) for index, row in enumerate(rows)]
        return rng.sample(sequenced_rows, len(sequenced_rows))

    def make_behavior_event(time):
        event_types = ["pv"] * 6 + [
            "cart",
            "cart",
            "buy",
            "buy",
            "fav",
            "PV",
            "pv ",
            "",
        ]
        return (
            pick(range(12), hot_key=3),
            pick([-1, 2**40, *range(6)], hot_key=2),
            pick(range(3)),
            pick(event_types),
            time,
        )

    def make_access_event(time):
        time_ms = None if time is None else time * 1000 + rng.choice([0, 0, 0, 1, 999])
        url = pick(_URLS + _WIDE_URLS, hot_key="/login")
        return (
            pick(_ADDRESSES, hot_key="192.0.2.1"),
            "-",
            time_ms,
            pick(["GET", "POST", "POST", "post"]),
            url,
        )

    def make_log_line(time):
        ip, user, _, method, url = make_access_event(time)
        timestamp = datetime.fromtimestamp(time or 0, UTC)
        return (f"{ip} {user} - {timestamp:%d/%m/%Y:%H:%M:%S} +0000 {method} {url}",)

    def make_login_event(time):
        event_types = ["fail"] * 7 + ["success", "success", "challenge", "FAIL"]
        user = pick(range(30), hot_key=3)
        ip = (
            pick(_ADDRESSES, hot_key="192.0.2.1")
            if (user or 0) < 20
            else pick([f"198.51.100.{user // 3}", ""])
        )
        return user, ip, pick(event_types), time

    def make_order_event(time):
        event_types = ["create"] * 4 + ["pay"] * 3 + ["cancel", "coupon", "Pay", ""]
        order_id = pick(range(60), hot_key=7)
        return (
            order_id,
            pick(event_types),
            pick_tx_id() if (order_id or 0) < 30 else pick(["", f"own{order_id // 2}"]),
            time,
        )

    def pick_tx_id():
        return pick(["", " ", "a", "A", "b", "c"], hot_key="UNSET")

    def with_edge_cases(lines, edge_cases):
        return lines + [(-1000 - index, line) for index, line in enumerate(edge_cases)]

    def make_timestamp(time):
        return (
            None
            if time is None
            else datetime(1970, 1, 1)
            + timedelta(seconds=time, microseconds=pick([0, 999]) or 0)
        )

    def make_app_event(time):
        event_types = ["error"] * 3 + ["view", "view", "signup", "purchase"]
        scaled_time = (
            time if time is None or time < START - 5000 else START + (time - START) * 48
        )
        values = [0.1, -2.5, 7.0, float("nan"), float("inf"), float("-inf")]
        return (
            rng.randrange(5),
            make_timestamp(scaled_time),
            pick(range(20), hot_key=1),
            pick(event_types),
            pick(values),
        )

    behavior_lines = with_edge_cases(
        generate_rows(lambda time: (",".join(map(str, make_behavior_event(time))),)),
        BEHAVIOR_EDGE_CASES,
    )
    messages = [
        (seq % 3, seq, datetime(2025, 3, 4), line) for seq, line in behavior_lines
    ]
    order_events = generate_rows(make_order_event)
    receipts = [
        (
            tx_id if rng.random() < 0.8 else pick_tx_id(),
            pick(["card", "wallet"]),
            time and time + rng.choice(offsets),
        )
        for *_, tx_id, time in sorted(order_events)
        for offsets in [[-86401, -86400, -4, -3, -1, 0, 0, 1, 3, 4, 50, 86400]]
        if rng.random() < 0.7
    ]
    request_burst = [
        (10**6 + n, "192.0.2.1", "-", START * 1000, "GET", "/") for n in range(50)
    ]
    password_spray = [
        (10**6 + n, 100 + n % 12, "203.0.113.9", "fail", START + 200 * n)
        for n in range(20)
    ]
    day_offsets = [day * 86400 for day in (-400, -1, 0, 1, 365, 366)]
    return {
        "behavior_events": generate_rows(make_behavior_event),
        "behavior_lines": behavior_lines,
        "behavior_topic": messages + messages[:5] * 60,
        "access_events": generate_rows(make_access_event, 2 * size) + request_burst,
        "access_lines": with_edge_cases(
            generate_rows(make_log_line), ACCESS_EDGE_CASES
        ),
        "login_events": generate_rows(make_login_event, 2 * size) + password_spray,
        "account_reviews": [
            (
                seq,
                rng.randrange(35),
                pick(["attacked", "benign", "Benign"]),
                START + rng.choice(day_offsets[1:4]),
            )
            for seq in range(45)
        ],
        "order_events": order_events,
        "receipt_events": [(seq, *receipt) for seq, receipt in enumerate(receipts)],
        "events": [row[1:] for row in generate_rows(make_app_event)],
        "orders": [
            (key, pick(["O", "P", "F"]), make_timestamp(pick(day_offsets)))
            for key in range(200)
        ],
        "lineitem": [
            (
                pick(range(250), hot_key=1) or 0,
                pick(["R", "R", "N"]),
                make_timestamp(pick(day_offsets)),
            )
            for _ in range(500)
        ],
    }
