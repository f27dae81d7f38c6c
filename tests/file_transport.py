"""A transport that answers API calls from files, for tests without a network."""

import json
import os


def from_files(url: str, params: dict, headers: dict, timeout: float):
    root = url.removeprefix("file://")
    path = os.path.join(root, f"{params['date']}.json")
    if not os.path.exists(path):
        raise TimeoutError(f"no answer for {params['date']}")
    with open(path) as fh:
        text = fh.read()
    status = 200 if text.startswith("{") else 503
    return status, text


def in_pages(url: str, params: dict, headers: dict, timeout: float):
    """Pages 1 to 3 of a day; the second one is busy when it is asked for the first time."""
    page, asked = params["page"], os.path.join(url.removeprefix("file://"), "asked")
    if page == 2 and not os.path.exists(asked):
        open(asked, "w").close()
        return 503, "busy"
    records = [{"customer_id": 10 * page, "stage_name": "Lead Created", "event_date": params["date"]}]
    return 200, json.dumps({"records": records, "next": page + 1 if page < 3 else None})
