"""Order fulfilment analytics: funnel, delivery speed, backlog and the impact of delays."""
