"""Generate small input tables covering the edge cases that the schemas allow.

The data includes boundary and tied timestamps, late-arriving and duplicate rows, nulls throughout, and deliberately
corrupted response bodies. All of it is synthetic.
"""

import json
import random
from datetime import timedelta

from tests.support import at, chat_body, day, news_body, quote_body

DAYS = (1, 2, 3, 4, 5, 8, 9, 10, 11, 12, 14)
TIMES_OF_DAY = (
    "00:00",
    "00:05",
    "02:30:00.25",
    "05:59:59.999999",
    "06:00",
    "06:15",
    "06:30:00.000001",
    "07:00",
    "12:00",
    "12:05",
    "12:10:00.000001",
    "17:30",
    "23:29:59.5",
    "23:30",
    "23:50",
    "23:59:59.999999",
)
CODES = ("000001",) * 5 + (
    "600002",
    "300003",
    "830004",
    "430005",
    "900006",
    "600007",
    "000008",
    "12",
    "6000009",
    "",
)
NAMES = (
    "甲银行",
    "甲银",
    "*ST乙",
    "丙_U",
    "丁&C",
    "戊 B",
    "己+/庚",
    "未知股票",
    "",
    "一二三四五六七八九",
    "🚀辛",
)
WORDS = (
    "黄金",
    "黄金储备",
    "原油",
    "利率",
    "C++",
    ".*",
    "100%",
    "a b",
    "a\nb",
    "\r\n",
    "|",
    '"',
    "\\",
    " ",
    "🚀",
    *NAMES,
)
TITLES = (
    "明天涨停",
    "继续看空",
    "涨停涨停涨停",
    "顶",
    "",
    " ",
    "一\n二三",
    "回车\r\n换行",
    '带"引号"|竖线',
    "🚀起飞🚀",
    "<b>加粗",
    "加群领牛股",
    "ok",
    None,
)
ANCHORS = (
    '<div class="tit_01"><a>{}</a></div>',
    "<DIV CLASS=xtit_012><A HREF='/p'>\n\t{}&nbsp;&#128640;</A></DIV>",
    '<div class="TIT_01"><a>{}</a></div>',
    '<div class="a tit_01"><img src=/i.gif><br><a title="a>b">{}<em>尾</em>巴</a><span><a>不算数</a></span></div>',
    '<div class="tit_01"><a><b>{}</b></a></div>',
    '<div class="tit_01"><a>{}</div>',
    '<div data-class="tit_01"><a>{}</a></div>',
    '<!-- <div class="tit_01"><a>{}</a></div> -->',
    "<script>w('<div class=\"tit_01\"><a>{}</a></div>')</script>",
    '<table><tr><td><a href="?s=1&amp;tid=2">{}</a><td><a href="/user">不算数</a></tr></table>',
    '<table><tr><td><font><a href="?tid=2">{}</a></font></td></tr></table>',
)


class EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def some(self, factory, max_count):
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def moment(self):
        return at(self.pick(*DAYS), self.pick(*TIMES_OF_DAY))

    def status(self):
        return self.pick(*[200] * 10, 500, None)

    def stored(self, rows):
        """Assign sequential IDs, add duplicates to simulate redelivery, and randomise the row order."""
        indexed_rows = [(row_id, *row) for row_id, row in enumerate(rows)]
        indexed_rows += (
            self.random.choices(indexed_rows, k=len(indexed_rows) // 8)
            + indexed_rows[:1] * 30
        )
        self.random.shuffle(indexed_rows)
        return indexed_rows

    def damaged(self, body):
        return self.pick(
            *[body] * 14,
            body[: len(body) // 2],
            body + "{}",
            "<html>忙</html>",
            "[]",
            "",
            None,
        )

    def partial(self, **fields):
        return {
            key: self.pick(*[value] * 12, None)
            for key, value in fields.items()
            if self.random.random() > 0.06
        }

    def news_item(self):
        digest = "".join(self.some(lambda: self.pick(*WORDS), 5))
        showtime = self.pick(
            "09:30:00",
            "23:59:00",
            "07:00:00",
            "2024-03-02 05:00:00",
            "25:00:00",
            "刚刚",
            "",
            None,
        )
        return (
            self.pick(None, "pinned", *map(str, range(60))),
            self.pick(*[digest] * 9, None),
            showtime,
        )

    def news_poll(self):
        items = [
            (int(i) if i in ("1", "2") else i, *rest)
            for i, *rest in self.some(self.news_item, 12)
        ]
        body = self.pick(
            *["{}"] * 6, "// }} {{\n{}", "{{}}\n{}", "{}\r\nvar more={{}};"
        ).format(news_body(*items))
        return self.moment(), self.status(), self.damaged(body)

    def rank_poll(self):
        def make_item():
            code_template = self.pick(
                "SZ{}",
                "SH{}",
                "{}",
                "BJ{}",
                "sz{}",
                " SZ{}\N{IDEOGRAPHIC SPACE}",
                "{}.SH",
                "SSZH{}",
                "{}\n",
            )
            heat = self.pick(1.5, -2, 0, 12345678.25)
            return self.partial(
                sc=code_template.format(self.pick(*CODES, "６００００２")),
                rk=self.random.randint(1, 20),
                mainForce=heat,
            )

        return (
            self.moment(),
            self.status(),
            self.damaged(json.dumps(self.partial(data=self.some(make_item, 14)))),
        )

    def symbol(self):
        code = self.pick(*CODES)
        return {"0": "sz", "3": "sz", "6": "sh", "4": "bj", "8": "bj"}.get(
            code[:1], ""
        ) + code

    def quote(self):
        price = self.pick(
            *[f"{self.random.uniform(9, 11):.3f}"] * 9, "--", "0", "1e1", "NaN", " 10"
        )
        trade_day = self.pick(*map(day, DAYS), "2024-02-30", "2024-3-1")
        body = quote_body(
            self.pick(*NAMES[:2] * 9, *NAMES, "一二三四五六七八九十"),
            self.pick("10", "9.50"),
            price,
            trade_day,
        )
        return (
            self.moment(),
            self.symbol(),
            self.status(),
            self.pick(*[self.damaged(body)] * 9, 'a="甲"; b="乙,1"'),
        )

    def page(self):
        layouts = self.pick(ANCHORS, ANCHORS[:2], ANCHORS[-4:])
        html = "".join(
            self.some(lambda: self.pick(*layouts).format(self.pick(*TITLES[:9])), 28)
        ).encode("gbk")
        body = self.pick(
            *[html] * 6, html.replace(b"\xd5", b"\xff"), html + b"\x81", b"", None
        )
        return self.moment(), self.symbol(), self.status(), body

    def reply(self):
        def make_verdict():
            return self.partial(
                name=self.pick(*NAMES),
                code=self.pick(*CODES, 600002, 8, "SH600002", "600002\n"),
                sentiment=self.pick("bullish", "bearish", "neutral", "Bullish"),
                tag=self.pick("乐观", "悲观", "分歧", "观望"),
                reason=self.pick("<script>'x'</script>", "长" * 50, "长" * 51),
            )

        analysis = self.partial(
            news_summary=self.some(
                lambda: self.pick("短\n行", "字" * 50, "字" * 100, "字" * 101, "a<b"), 6
            ),
            market_summary=self.pick("偏多 & 稳", "字" * 101, ""),
            stocks=self.some(make_verdict, 12),
        )
        invalid_fields = self.pick(
            *[{}] * 20,
            {"news_summary": "文"},
            {"news_summary": [1]},
            {"market_summary": 2},
            {"stocks": [None]},
        )
        wrapper = self.pick(
            *["{}", "```json\n{}\n```", "\N{IDEOGRAPHIC SPACE}```{}"] * 5,
            "好的：{}",
            "{} 完",
            "[{}]",
        )
        captured_at = self.moment()
        body = self.damaged(
            chat_body(
                wrapper.format(
                    json.dumps(analysis | invalid_fields, ensure_ascii=False)
                )
            )
        )
        return (
            captured_at,
            captured_at.date() - timedelta(days=self.pick(0, 0, 1)),
            self.status(),
            body,
        )

    def snapshot(self):
        timestamp = self.moment()
        snapshot_id = self.random.randint(1, 3)

        def make_row():
            rank = self.pick(None, *range(1, 16))
            heat = self.pick(0.0, None, -3.5, 1e7, self.random.uniform(1, 99))
            return (
                timestamp,
                snapshot_id,
                rank,
                self.pick(*CODES),
                self.pick(*NAMES),
                heat,
            )

        return self.some(make_row, 13)

    def crawl(self):
        timestamp, code = self.moment(), self.pick(*CODES)
        return self.some(
            lambda: (
                timestamp,
                code,
                self.pick(*NAMES, None),
                self.pick(None, *range(1, 15)),
                self.pick(*TITLES),
            ),
            15,
        )

    def archive_file(self, header, make_record):
        lines = [
            header,
            *self.some(
                lambda: self.pick(
                    *[make_record()] * 8, "", "孤", make_record() + "|多|余"
                ),
                9,
            ),
        ]
        text = self.pick("\n", "\r\n").join(lines) + self.pick("\n", "")
        return self.pick(
            *[text.encode("utf-8-sig")] * 6,
            text.encode(),
            (text + "\n坏").encode("gb18030"),
            b"",
        )

    def archive(self):
        def field(*choices):
            text = self.pick(*choices) or ""
            return (
                '"' + text.replace('"', '""') + '"'
                if set(text) & set('|"\r\n')
                else text
            )

        def make_news_record():
            return "|".join(
                [
                    field("03 09:00", "03 10:00", ""),
                    field(*TITLES),
                    field("黄金", " 黄金", "原油", ""),
                ]
            )

        def make_rank_record():
            ts = field(
                str(self.moment())[:19],
                str(at(1)),
                "2024-03-10 02:30:00",
                "2024-03-01",
                "2024-02-30 00:00:00",
            )
            return "|".join(
                [
                    ts,
                    field("1", "2", "x", "", "1.5"),
                    field(*CODES),
                    field(*NAMES),
                    field("1.5", "--", "-2", ""),
                ]
            )

        def make_comment_record():
            return "|".join(
                [field("1", "2", "x", ""), self.pick(field(*TITLES), '中间"有"引号')]
            )

        files = {}
        for site in ("north", "south site"):
            for label in ("2024_03_01", "2024_03_02", "2024_03_10", "2024_02_30"):
                news_file = self.archive_file(
                    "datetime|content|target", make_news_record
                )
                files[f"{site}/bot1_data/raw_data/{label}_bot1_raw.csv"] = news_file
                files[f"{site}/bot2_data/raw_data/{label}_bot2_rank.csv"] = (
                    self.archive_file("a|b|c|d|e", make_rank_record)
                )
                for name in (
                    f"{label}_*ST 乙+%41_000001.csv",
                    f"{label}_丙_U_600002.csv",
                    "x_1.csv",
                    "x.csv.tmp",
                    "deep/x.csv",
                ):
                    files[f"{site}/bot3_data/{label}/{name}"] = self.archive_file(
                        "rank|title", make_comment_record
                    )
        return list(files.items())

    def tables(self):
        def generate_rows(factory, count):
            return self.stored([factory() for _ in range(count)])

        def make_news_row():
            news_id, digest, showtime = self.news_item()
            return self.moment(), news_id, showtime, digest

        addresses = ("a@desk.example", "A@desk.example", "b@desk.example", "", None)
        return {
            "news_polls": generate_rows(self.news_poll, 150),
            "rank_polls": generate_rows(self.rank_poll, 90),
            "quote_replies": generate_rows(self.quote, 700),
            "forum_pages": generate_rows(self.page, 200),
            "model_replies": generate_rows(self.reply, 90),
            "news_items": generate_rows(make_news_row, 900),
            "rank_history": self.stored(
                [row for _ in range(110) for row in self.snapshot()]
            ),
            "forum_titles": self.stored(
                [row for _ in range(150) for row in self.crawl()]
            ),
            "archive_files": self.archive(),
            "labeled_titles": [
                (
                    i,
                    self.pick(*TITLES),
                    self.pick("bullish", "neutral", "Bearish", None),
                )
                for i in range(-5, 60)
            ],
            "keyword_files": [
                (
                    1,
                    at(1, "06:00"),
                    "黄金\r\n 黄金储备\N{NO-BREAK SPACE}\n\n.*\ra b\n黄金\n|",
                ),
                (3, at(3), "原油\nC++\n100%\n甲银\n🚀\n\\"),
                (2, at(3), "利率"),
                (4, at(5, "00:00"), None),
                (5, at(8, "06:00"), " \n"),
                (6, at(8), '黄金储备\n黄金\n利率\n原油\n甲\n"'),
            ],
            "mail_routes": [
                (
                    i,
                    self.pick(*["smtp.example"] * 4, "", None),
                    self.pick(465, None),
                    self.pick(*addresses),
                    self.pick(*addresses),
                )
                for i in range(30)
            ],
        }
