"""Operators that turn raw crawled text into training data for language models:
language identification, chat formatting, text scoring, decontamination, line and
document deduplication, main-text extraction, mixing and personal-data search."""
