"""Column expressions: event times, calendar periods, typed JSON values, text and vectors."""
