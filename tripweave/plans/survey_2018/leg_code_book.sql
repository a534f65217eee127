SELECT unnest(string_split(codes, ' ')) AS code, mode
FROM (VALUES ('pt', 'B11 B12 B13 B14 B15 B525 B526 B527 B528'),
             ('car', 'B21'),
             ('car_passenger', 'B22'),
             ('2RM', 'B31 B32'),
             ('bike', 'B40'),
             ('other', 'B51 B511 B512 B513 B52 B523'),
             ('outside', 'B521 B522 B524 B529'),
             ('walk', 'B61 B611 B614 B615 B616 B62 B621 B622')) AS book(mode, codes)
