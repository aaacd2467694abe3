"""Reference CSV parser, implemented as a character-level state machine."""


def read_records(
    text: str | None, separator: str = ","
) -> list[tuple[list[str], bool]]:
    """Return each record's fields and whether the record ends in an unterminated quoted field."""
    text = text or ""
    records = []
    fields = [""]
    state = "start"
    record_start = 0
    pos = 0
    while pos < len(text):
        char, step = text[pos], 1
        if state == "quoted":
            if text.startswith('""', pos):
                fields[-1], step = fields[-1] + '"', 2
            elif char == '"':
                state = "plain"
            else:
                fields[-1] += char
        elif char == "\n" or text.startswith("\r\n", pos):
            if pos > record_start:
                records.append((fields, False))
            step = 1 if char == "\n" else 2
            fields = [""]
            state = "start"
            record_start = pos + step
        elif char == separator:
            fields, state = [*fields, ""], "start"
        elif char == '"' and state == "start":
            state = "quoted"
        else:
            fields[-1], state = fields[-1] + char, "plain"
        pos += step
    return (
        [*records, (fields, state == "quoted")] if record_start < len(text) else records
    )
