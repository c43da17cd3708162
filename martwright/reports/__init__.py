"""Business reports on sales, finance, listings, buyers and fulfilment."""
