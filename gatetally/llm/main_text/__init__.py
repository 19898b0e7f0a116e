"""Extract the main text of web pages with gradient-boosted trees over their DOM nodes."""

from gatetally.llm.main_text.extraction import extract_main_text, fit_extractor

__all__ = ["extract_main_text", "fit_extractor"]
