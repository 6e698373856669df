"""Chat model clients for commentary. Any picklable ``ChatModel`` implementation can be used."""

import json
import math
import time
import urllib.error
import urllib.request
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

CELL_SEPARATOR = " | "


class ChatResponse(NamedTuple):
    """The first completion choice, and whether it was truncated at the token limit."""

    text: str
    cut_short: bool = False


class ChatModel(Protocol):
    """Returns a completion for a system message and a prompt, or raises on failure."""

    name: str

    def complete(self, system: str, prompt: str, max_tokens: int) -> ChatResponse: ...


@dataclass(frozen=True)
class HttpChatModel:
    """Client for a chat-completions endpoint. Retries HTTP 429 and 5xx errors with backoff."""

    url: str
    name: str
    api_key: str = field(repr=False)
    timeout_seconds: float = 60.0
    retry_after_seconds: tuple[float, ...] = (1.0, 4.0)

    def complete(self, system: str, prompt: str, max_tokens: int) -> ChatResponse:
        content_by_role = {"system": system, "user": prompt}
        messages = [
            {"role": role, "content": text} for role, text in content_by_role.items()
        ]
        payload = {"model": self.name, "max_tokens": max_tokens, "messages": messages}
        choice = self._post_patiently(payload)["choices"][0]
        text = choice["message"]["content"]
        if not isinstance(text, str):
            raise ValueError("The first choice holds no text.")
        return ChatResponse(text, choice.get("finish_reason") == "length")

    def _post_patiently(self, payload: dict) -> dict:
        for delay in self.retry_after_seconds:
            try:
                return self._post(payload)
            except urllib.error.HTTPError as error:
                if error.code != 429 and error.code < 500:
                    raise
            time.sleep(delay)
        return self._post(payload)

    def _post(self, payload: dict) -> dict:
        headers = {
            "Content-Type": "application/json",
            "Authorization": f"Bearer {self.api_key}",
        }
        request = urllib.request.Request(
            self.url, json.dumps(payload).encode(), headers
        )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)


@dataclass(frozen=True)
class OfflineChatModel:
    """Offline stub that summarizes the best and worst price change in the prompt's table."""

    name: str = "offline-writer"

    def complete(self, system: str, prompt: str, max_tokens: int) -> ChatResponse:
        header, *lines = prompt.rpartition("\n\n")[2].split("\n")
        fields = header.split(CELL_SEPARATOR)
        coins = [
            dict(zip(fields, line.rsplit(CELL_SEPARATOR, len(fields) - 1)))
            for line in lines
        ]
        moves = sorted(filter(None, map(self._move, coins)))
        sentences = [f"Coins in this report: {len(coins)}."]
        for change, name in dict.fromkeys(moves[-1:] + moves[:1]):
            sentences.append(
                f"{name} {'fell' if change < 0 else 'rose'} {abs(change):.1f}%."
            )
        if not moves:
            sentences.append("No 24-hour change is known.")
        sentences.append(
            f"Coins that gained: {sum(change > 0 for change, _ in moves)}."
        )
        words = " ".join(sentences).split(" ")
        return ChatResponse(" ".join(words[:max_tokens]), len(words) > max_tokens)

    @staticmethod
    def _move(coin: dict[str, str]) -> tuple[float, str] | None:
        try:
            change = float(coin["change_24h_percent"])
        except (KeyError, ValueError):
            return None
        return (change, coin["name"]) if math.isfinite(change) else None
