"""Operations that turn raw text tables into training data: language labels,
copy detection, secret scans, tokenisation, packing, URL filters and vector search."""
