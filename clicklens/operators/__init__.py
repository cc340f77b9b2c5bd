"""DataFrame-to-DataFrame operators: filters, action cleaning, sessions,
audiences, distributions, rankings, sampling, page paths and daily
activity measures."""
