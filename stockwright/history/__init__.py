"""Monthly time series over the combined ledgers of all companies."""
