"""Generic DataFrame operators reused by the business plans."""
