"""Preparing text for language-model training: formatting, cleaning, de-duplication, filtering, mixing."""
