-- Marketing channel per attribution row.
SELECT blended_user_id, referrer_source, referrer_medium, CASE WHEN lower(referrer_medium) IN ('cpc', 'ppc', 'paidsearch', 'paid search') THEN 'Paid Search'
            WHEN lower(referrer_medium) IN ('display', '+cta+start+free+today', 'sponcon', 'social-paid', 'fbdvby') THEN 'Display'
            WHEN lower(referrer_medium) IN ('email', 'nurture') OR lower(referrer_source) = 'email' THEN 'Email'
            WHEN lower(referrer_medium) = 'referral' THEN 'Referral'
            WHEN lower(referrer_medium) IN ('social', 'rss') THEN 'Social'
            WHEN lower(referrer_medium) IN ('organic', 'search')
                 OR (lower(referrer_medium) = 'unknown' AND lower(referrer_source) IN ('google', 'yahoo!')) THEN 'Organic Search'
            WHEN lower(referrer_medium) IN ('direct', '', 'invite') OR referrer_medium IS NULL THEN 'Direct'
            ELSE '(Other)' END AS channel_grouping FROM visitor_attribution
