SELECT uniqueid AS advert_id, urls AS advert_url, urlpostdatetime AS posted_text, postdate AS posted_on
FROM board_index
