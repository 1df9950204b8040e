"""Generic DataFrame operators, independent of the payment and storm domains."""
