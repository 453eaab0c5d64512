"""Column-to-column functions: code clean-up, date parsing, calendar, flight derivations."""
