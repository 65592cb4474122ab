"""Column expressions shared by the operators: calendar parts, outcome tests,
statistics helpers and the rule tables for door names, headers and text."""
