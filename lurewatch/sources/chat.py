"""A client for language models served through a chat completions HTTP API."""

import json
import urllib.request
from collections.abc import Callable

# Sampling parameters that keep responses short and nearly deterministic.
SAMPLING_PARAMS = {"temperature": 0.1, "top_p": 0.9, "max_tokens": 2048}
TIMEOUT_SECONDS = 30


def make_chat_client(
    base_url: str, model: str, api_key: str | None = None
) -> Callable[[str], str]:
    """Create a function that sends a prompt and returns the model's response.

    It holds no open connection, so it can be serialised and sent to executors.
    """
    url = f"{base_url.rstrip('/')}/chat/completions"
    headers = {"Content-Type": "application/json"}
    if api_key:
        headers["Authorization"] = f"Bearer {api_key}"

    def request_completion(prompt: str) -> str:
        body = {
            "model": model,
            "messages": [{"role": "user", "content": prompt}],
            **SAMPLING_PARAMS,
        }
        request = urllib.request.Request(url, json.dumps(body).encode(), headers)
        with urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS) as response:
            return json.load(response)["choices"][0]["message"]["content"]

    return request_completion
