"""DataFrame-to-DataFrame operators, grouped by workload.

text            tokens, word counts, corpus totals, approximate distinct and frequent words
readings        station temperature filters, means, partial sums, yearly series, quality checks
links           page-name filter, strict markup scan, link resolution, adjacency
graph           distinct pages, dense ids, edges, real links, sparse transition matrix, counts
ranking         matrix-vector products, rank steps, the rank loop and its stored state, top k
clusters        islands of the link graph, hubs and authorities
climate         trusted daily values, monthly summaries, temperature trends
classify        checklist labels, feature slots, split, random forest, error rate
xml_links       the per-page scan run inside mapInArrow
taxon_counts    column-wise counts of checklist lines, run inside mapInArrow
"""
