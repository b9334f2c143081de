"""Operators that turn raw text into training data: cleaning, de-duplication, scoring, encoding."""
