"""Account graph analysis: entity resolution, circular trading detection and centrality."""
