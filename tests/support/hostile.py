"""Small adversarial tables with frequent collisions. All data, even malformed text, is synthetic.

Values are drawn from small domains, so ties, duplicate keys and conflicting versions are
common. Block times are not monotonic in block number, and any optional column may be null.
"""

import json
import random
from dataclasses import astuple
from datetime import timedelta
from decimal import Decimal

from chainloom.decoding.events import SWAP, TRANSFER
from chainloom.defaults import CHAIN, POOL, SPOT_CHECK_BLOCK, TOKEN
from chainloom.sources.log_files import NODE_FIELDS
from tests.support.rows import (
    START_TIME,
    address,
    make_rpc_response,
    digest,
    hex_to_bytes,
    make_raw_log,
    word,
)

OTHER_TOKEN = "0x" + "0b" * 20
THIRD_TOKEN = "0x" + "fc" * 20
OTHER_POOL = "0x" + "d1" * 20
UNLISTED_POOL = "0x" + "d2" * 20
OTHER_TOPIC = "0x" + "ab" * 32

TOKENS = [TOKEN, TOKEN, TOKEN, OTHER_TOKEN, THIRD_TOKEN]
POOLS = [POOL, POOL, POOL, OTHER_POOL, UNLISTED_POOL]
CHAINS = [CHAIN, CHAIN, CHAIN, CHAIN, "Ethereum", "sidechain"]
ADDRESSES = [0, 1, 2, 3, 1 << 20, 2 << 20, 3 << 20, 2**160 - 1, int(POOL, 16)]
BLOCKS = range(SPOT_CHECK_BLOCK - 5, SPOT_CHECK_BLOCK + 25)
AMOUNTS = [0, 0, 98, 99, 100, 101, 5 * 10**10, 2**64 + 1, 10**33 + 7]
TEXTS = ["Acme", "acme", "acme ", "Élan", "Élan", "￮", "\U0001f98a", ""]


class AdversarialTableGenerator:
    """Generates all input tables from a seed."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def build(self):
        stored_transfers = self.unique(self.transfer() for _ in range(900))
        block_loads = [
            (block, table)
            for table in ("erc20_transfers", "uniswap_v3_swaps", "ERC20_transfers")
            for block in self.random.choices(BLOCKS[:12], k=7)
        ]
        return {
            "raw_logs": self.repeated([self.log() for _ in range(900)]),
            "log_responses": [
                self.log_answer(response_id) for response_id in range(60)
            ],
            "header_responses": [
                self.header_answer(response_id) for response_id in range(30)
            ],
            "erc20_transfers": stored_transfers,
            "uniswap_v3_swaps": self.unique(self.swap() for _ in range(400)),
            "block_cache": [
                {"block_number": block, "block_time": self.time()}
                for block in BLOCKS[:18:2]
            ],
            "block_load": [
                {"block_number": block, "load_table": table}
                for block, table in block_loads
            ],
            "token_transfers": self.repeated(
                [
                    self.provided(row)
                    for row in [
                        *stored_transfers[30:],
                        *[self.transfer() for _ in range(500)],
                    ]
                ]
            ),
            "dex_trades": self.repeated([self.trade() for _ in range(400)]),
            "owner_labels": self.repeated([self.label() for _ in range(14)]),
            "name_labels": self.repeated([self.label() for _ in range(40)]),
            "watched_contracts": make_watch_list(),
            "catch_up_log_responses": [
                self.session_log_answer(response_id) for response_id in range(40)
            ],
            "catch_up_header_responses": [
                self.header_answer(response_id)
                | {"asked_blocks": self.random.sample(BLOCKS, 3)}
                for response_id in range(60)
            ],
        }

    def unique(self, rows):
        return list({(row["tx_hash"], row["log_index"]): row for row in rows}.values())

    def repeated(self, rows):
        return rows + self.random.choices(rows, k=len(rows) // 5)

    def maybe(self, value):
        return None if self.random.random() < 0.1 else value

    def time(self):
        day_offset = self.pick([-40, -1, 0, *range(14, 32), *range(21, 26), 75])
        return START_TIME + timedelta(
            days=day_offset, seconds=self.pick([-1, 0, 0, 1800, 3600.5, 21600, 50000])
        )

    def party(self):
        return (
            self.pick(ADDRESSES)
            if self.random.random() < 0.8
            else self.random.randrange(10, 90)
        )

    def event(self):
        block_time = self.time()
        return {
            "blockchain": self.pick(CHAINS),
            "tx_hash": digest(self.random.randrange(250) << 248),
            "log_index": self.random.randrange(4),
            "block_number": self.pick(BLOCKS),
            "block_time": block_time,
            "block_month": self.pick([block_time] * 9 + [self.time()])
            .date()
            .replace(day=1),
        }

    def transfer(self):
        return self.event() | {
            "token_address": hex_to_bytes(self.pick(TOKENS)),
            "from_address": address(self.party()),
            "to_address": address(self.party()),
            "amount_raw": Decimal(self.pick(AMOUNTS)),
            "amount_decimals": 6,
        }

    def provided(self, row):
        nullable_columns = [
            "token_address",
            "log_index",
            "from_address",
            "to_address",
            "amount_raw",
        ]
        return (
            row
            | {name: self.maybe(row[name]) for name in nullable_columns}
            | {"loaded_at": self.time()}
        )

    def signed(self):
        return self.pick([*AMOUNTS, 10**35 + 1]) * self.pick([1, -1])

    def swap(self):
        return self.event() | {
            "pool_address": hex_to_bytes(self.pick(POOLS)),
            "sender": address(self.party()),
            "recipient": address(self.pick([1, 2])),
            "amount0_raw": Decimal(self.signed()),
            "amount1_raw": Decimal(self.signed()),
            "sqrt_price_x96": Decimal(self.pick([0, 2**90, 2**96, 3 * 2**110])),
            "liquidity": Decimal(self.pick(AMOUNTS)),
            "tick": self.pick([-(2**31), -887272, 0, 5, 2**31 - 1]),
        }

    def trade(self):
        pairs = [
            "USDC-WETH",
            "WETH-USDC",
            "WETH-USDC",
            "usdc-weth",
            "A-B-C",
            "-",
            "É-Z",
            "X",
        ]
        return self.event() | {
            "log_index": self.maybe(self.random.randrange(4)),
            "project": self.pick(["uniswap", "uniswap", "uniswap", "Uniswap "]),
            "token_pair": self.maybe(self.pick(pairs)),
            "tx_from": self.maybe(address(self.party())),
            "amount_usd": self.maybe(
                Decimal(self.pick(["0", "0.01", "5", "-5", "9" * 16]))
            ),
        }

    def label(self):
        text_fields = {
            name: self.maybe(self.pick(TEXTS))
            for name in ("account_owner", "contract_name", "name")
        }
        return {
            "address": address(self.party()),
            "blockchain": self.pick(CHAINS),
            **text_fields,
        }

    def spelled(self, text):
        """Return a valid formatting variant of a hex string, or occasionally a malformed one."""
        if self.random.random() > 0.03:
            return self.pick([text, text, text.upper(), text[2:]])
        malformed = [
            text[:-1],
            text + "0",
            text[:-1] + "g",
            text + "\n",
            " " + text,
            "0x" + text,
        ]
        return self.pick([*malformed, text[:-2] + "é", "-" + text[3:], "0x", "", None])

    def log(self):
        large_amounts = [
            2**63,
            2**126,
            10**38 - 1,
            10**38,
            2**255,
            2**256 - 1,
            self.random.getrandbits(256),
        ]
        token = self.pick(TOKENS)
        parties = [self.pick([1, 2]), self.pick([*ADDRESSES, 2**160])]
        amounts = [
            self.pick([*AMOUNTS, *large_amounts]) * self.pick([1, -1]) for _ in range(2)
        ]
        pool_state = [
            self.pick([2**96] * 5 + [2**160 - 1] * 3 + [2**160]),
            self.pick([7] * 5 + [2**128 - 1] * 3 + [2**128]),
            self.pick([0, -1, 2**23 - 1, -(2**23)] * 3 + [2**23, -(2**23) - 1]),
        ]
        amount = self.pick(AMOUNTS if token == TOKEN else large_amounts)
        contract, topic, indexed, words = self.pick(
            [(token, TRANSFER.topic, parties, [amount])] * 12
            + [
                (
                    self.pick(POOLS),
                    SWAP.topic,
                    [1, self.pick([1, 2])],
                    amounts + pool_state,
                )
            ]
            * 8
            + [
                (token, TRANSFER.topic, [*parties, 7], []),
                (token, TRANSFER.topic, parties, [amount, 9]),
                (POOL, SWAP.topic, parties, amounts),
                (POOL, OTHER_TOPIC, pool_state[2:], [amounts[0], parties[1]]),
            ]
        )
        event = self.event()
        tx = int.from_bytes(event["tx_hash"])
        block = event["block_number"]
        log = make_raw_log(
            contract, topic, indexed, words, tx, block, event["log_index"]
        )
        log["block_hash"] = "0x" + word(self.pick([block, block, BLOCKS[0]]))
        return {
            name: self.spelled(text)
            for name, text in log.items()
            if isinstance(text, str)
        } | {
            "topics": self.pick(
                [list(map(self.spelled, log["topics"]))] * 40 + [None, []]
            ),
            "removed": self.maybe(self.random.random() < 0.15),
            "batch_id": self.random.randrange(200),
            "landed_at": self.time(),
        }

    def answered(self, body, response_id):
        text = json.dumps(body, indent=self.pick([None, 1]))
        bodies = [text] * 16 + [
            text[:-1],
            text + "x",
            text + text,
            "<html>",
            '{"error":{}}',
            "",
            None,
        ]
        status = self.pick([200] * 12 + [429, 502, None])
        return make_rpc_response(
            self.pick(bodies), response_id, http_status=status, received_at=self.time()
        )

    def log_answer(self, response_id):
        logs = [self.log() for _ in range(self.pick([0, 5, 20]))]
        items = [
            {field: log[name] for name, field in NODE_FIELDS.items()} for log in logs
        ]
        result = self.pick([items] * 4 + [[*items, None, {}, 7], None, "[]"])
        from_block = self.pick([0, 9, 18, 27, 37, 60])
        return self.answered({"result": result}, response_id) | {
            "address": self.pick([TOKEN, TOKEN.upper(), POOL, OTHER_POOL]),
            "topic0": TRANSFER.topic,
            "from_block": from_block,
            "to_block": from_block + self.pick([9, 9, 9, 0, -1]),
        }

    def session_log_answer(self, response_id):
        """Return a log response for the default token or pool, with amounts small enough to sum."""
        contract, event, words = self.pick(
            [
                (TOKEN, TRANSFER, [self.pick(AMOUNTS)]),
                (POOL, SWAP, [self.signed(), 1, 2, 3, -4]),
            ]
        )
        from_block, logs = self.pick(BLOCKS[::4]), []
        for _ in range(self.pick([0, 8])):
            tx = self.random.randrange(250) << 248
            block = from_block + self.random.randrange(7)
            log = make_raw_log(
                self.pick([contract] * 9 + TOKENS),
                event.topic,
                [1, 2],
                words,
                tx,
                block,
            )
            logs.append(log | {"block_number": self.spelled(log["block_number"])})
        items = [
            {field: log[name] for name, field in NODE_FIELDS.items()} for log in logs
        ]
        return self.answered({"result": items}, response_id) | {
            "address": self.pick([contract, contract.upper()]),
            "topic0": event.topic,
            "from_block": from_block,
            "to_block": from_block + self.pick([4, 4, 5, -1]),
            "received_at": START_TIME + timedelta(days=self.pick([43, 44, 60, 76])),
        }

    def header_answer(self, response_id):
        def make_item():
            block = self.pick(BLOCKS[:-2])
            epoch_seconds = int(self.time().timestamp())
            fields = {
                "number": hex(block),
                "hash": "0x" + word(block),
                "timestamp": hex(epoch_seconds),
            }
            result = {name: self.spelled(text) for name, text in fields.items()}
            malformed = [
                None,
                "text",
                result | {"number": block},
                result | {"timestamp": 123},
            ]
            return self.pick(
                [{"id": 1, "result": self.pick([result] * 20 + malformed)}] * 20
                + [{}, 5]
            )

        return self.answered([make_item() for _ in range(6)], response_id)


def make_watch_list():
    def make_abi_entry(name, topic, fields):
        keys = ("field_name", "abi_type", "is_indexed")
        inputs = [dict(zip(keys, field, strict=True)) for field in fields]
        return {"event_name": name, "topic0": topic, "inputs": inputs}

    abi = [
        *[
            make_abi_entry(event.name, event.topic, map(astuple, event.fields))
            for event in (TRANSFER, SWAP)
        ],
        make_abi_entry(
            "moved",
            OTHER_TOPIC.upper(),
            [
                ("delta", "int128", False),
                ("tick", "int24", True),
                ("payer", "address", False),
            ],
        ),
        make_abi_entry("shadowed", OTHER_TOPIC, [("value", "uint8", False)]),
    ]
    token_pair = {"token0": hex_to_bytes(TOKEN), "token1": hex_to_bytes(OTHER_TOKEN)}
    contracts = {
        TOKEN: {"kind": "token", "decimals": 6},
        OTHER_TOKEN: {"kind": "token", "decimals": 18},
        THIRD_TOKEN: {"kind": "token"},
        POOL: {"kind": "pool", "fee": 30, **token_pair},
        OTHER_POOL: {"kind": "pool", **token_pair},
    }
    return [
        {"address": hex_to_bytes(hex_address), "abi": abi, **row}
        for hex_address, row in contracts.items()
    ]
