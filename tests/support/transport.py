"""Stub transport that serves synthetic JSON-RPC responses without network access."""

import hashlib
import json
from dataclasses import dataclass
from pathlib import Path

from chainloom.sources.log_files import NODE_FIELDS
from tests.support.rows import header


@dataclass(frozen=True)
class RateLimitedStubTransport:
    """Rejects each payload once with HTTP 429, then responds. Requests are recorded in `folder`."""

    folder: str
    logs: list
    head: int
    failing_block: int | None = None
    missing_header: int | None = None

    def __call__(self, payload):
        request_file = Path(
            self.folder, hashlib.sha256(payload.encode()).hexdigest() + ".call"
        )
        if not request_file.exists():
            request_file.write_text(payload)
            return 429, None
        request = json.loads(payload)
        if isinstance(request, list):
            blocks = {item["id"] for item in request} - {self.missing_header}
            return 200, json.dumps(list(map(header, blocks)))
        if request["method"] == "eth_blockNumber":
            return 200, json.dumps({"result": hex(self.head)})
        from_block, to_block = (
            int(request["params"][0][key], 16) for key in ("fromBlock", "toBlock")
        )
        if self.failing_block in range(from_block, to_block + 1):
            return 502, "<html>"
        matching_logs = [
            log
            for log in self.logs
            if from_block <= int(log["block_number"], 16) <= to_block
        ]
        items = [
            {field: log[name] for name, field in NODE_FIELDS.items()}
            for log in matching_logs
        ]
        return 200, json.dumps({"result": items})

    def asked_headers(self):
        """Return the block numbers of each distinct header request recorded so far."""
        requests = [
            json.loads(request_file.read_text())
            for request_file in Path(self.folder).glob("*.call")
        ]
        return sorted(
            [item["id"] for item in request]
            for request in requests
            if isinstance(request, list)
        )
